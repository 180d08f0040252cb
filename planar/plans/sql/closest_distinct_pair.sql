-- Brute force over all pairs of distinct usable locations.
WITH p AS (SELECT DISTINCT x + 0.0 AS x, y + 0.0 AS y FROM geo_points WHERE isfinite(x) AND isfinite(y)),
pairs AS (SELECT least((a.x, a.y), (b.x, b.y)) AS lo, greatest((a.x, a.y), (b.x, b.y)) AS hi,
         sqrt((b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y)) AS distance FROM p a JOIN p b ON (a.x, a.y) < (b.x, b.y))
SELECT lo[1] AS x1, lo[2] AS y1, hi[1] AS x2, hi[2] AS y2, distance
FROM pairs ORDER BY distance, lo[1], lo[2], hi[1], hi[2] LIMIT 1
