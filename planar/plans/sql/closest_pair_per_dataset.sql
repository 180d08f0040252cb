-- Per dataset, brute force over pairs of different usable rows.
WITH p AS (SELECT row_number() OVER () AS rid, dataset, x + 0.0 AS x, y + 0.0 AS y
           FROM geo_points WHERE isfinite(x) AND isfinite(y)),
pairs AS (SELECT a.dataset, least((a.x, a.y), (b.x, b.y)) AS lo, greatest((a.x, a.y), (b.x, b.y)) AS hi,
         sqrt((b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y)) AS distance FROM p a JOIN p b ON a.dataset = b.dataset AND a.rid < b.rid),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY distance, lo[1], lo[2], hi[1], hi[2]) AS r
           FROM pairs)
SELECT dataset, lo[1] AS x1, lo[2] AS y1, hi[1] AS x2, hi[2] AS y2, distance FROM ranked WHERE r = 1
