-- Hull corners of each dataset's usable points, clockwise from its lowest corner.
WITH pts AS (SELECT DISTINCT dataset, x + 0.0 AS x, y + 0.0 AS y FROM geo_points WHERE isfinite(x) AND isfinite(y)),
e AS (SELECT dataset, s, x, min(s * y) AS v FROM pts, (VALUES (1), (-1)) t(s) GROUP BY dataset, s, x),
c AS (SELECT dataset, s, x, v FROM e
      QUALIFY v = min(v) OVER (PARTITION BY dataset, s ORDER BY x)
           OR v = min(v) OVER (PARTITION BY dataset, s ORDER BY x DESC)),
h AS (SELECT DISTINCT dataset, x, s * v AS y FROM c p
      WHERE NOT EXISTS (SELECT 1 FROM c a, c b
        WHERE a.dataset = p.dataset AND b.dataset = p.dataset AND a.s = p.s AND b.s = p.s
          AND a.x < p.x AND p.x < b.x
          AND (b.x - a.x) * (p.v - a.v) >= (b.v - a.v) * (p.x - a.x))),
o AS (SELECT dataset, arg_min(x, (y, x)) AS x0, min(y) AS y0 FROM h GROUP BY dataset)
SELECT h.dataset,
       CAST(row_number() OVER (PARTITION BY h.dataset
            ORDER BY (x = x0 AND y = y0) DESC, atan2(y - y0, x - x0) DESC) - 1 AS INTEGER) AS seq, x, y
FROM h JOIN o USING (dataset)
