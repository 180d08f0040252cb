-- Locations held by two or more usable point rows.
SELECT x + 0.0 AS x, y + 0.0 AS y, count(*) AS row_count, count(DISTINCT point_id) AS id_count
FROM geo_points WHERE isfinite(x) AND isfinite(y)
GROUP BY x + 0.0, y + 0.0 HAVING count(*) >= 2
