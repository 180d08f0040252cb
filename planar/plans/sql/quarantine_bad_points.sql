-- Point rows with a null or non-finite coordinate.
SELECT *, CASE WHEN x IS NULL OR y IS NULL THEN 'null' ELSE 'not_finite' END AS reason
FROM geo_points
WHERE NOT (coalesce(isfinite(x), false) AND coalesce(isfinite(y), false))
