-- Hull corners of all usable points, clockwise from the lowest corner.
-- Lower (s = 1) and upper (s = -1) chains: per x the extreme y, kept when it
-- is a running extreme from either side and not on or inside a chord.
WITH pts AS (SELECT DISTINCT x + 0.0 AS x, y + 0.0 AS y FROM geo_points WHERE isfinite(x) AND isfinite(y)),
e AS (SELECT s, x, min(s * y) AS v FROM pts, (VALUES (1), (-1)) t(s) GROUP BY s, x),
c AS (SELECT s, x, v FROM e
      QUALIFY v = min(v) OVER (PARTITION BY s ORDER BY x)
           OR v = min(v) OVER (PARTITION BY s ORDER BY x DESC)),
h AS (SELECT DISTINCT x, s * v AS y FROM c p
      WHERE NOT EXISTS (SELECT 1 FROM c a, c b
        WHERE a.s = p.s AND b.s = p.s AND a.x < p.x AND p.x < b.x
          AND (b.x - a.x) * (p.v - a.v) >= (b.v - a.v) * (p.x - a.x))),
o AS (SELECT x AS x0, y AS y0 FROM h ORDER BY y, x LIMIT 1),
hull AS (SELECT CAST(row_number() OVER (ORDER BY (x = x0 AND y = y0) DESC, atan2(y - y0, x - x0) DESC) - 1 AS INTEGER) AS seq, x, y
         FROM h, o)
SELECT seq, x, y FROM hull
