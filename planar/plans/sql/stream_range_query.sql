-- Arrived point records inside the standard window, with their arrival time.
SELECT point_id, dataset, x, y, loaded_at
FROM geo_points
WHERE isfinite(x) AND isfinite(y)
  AND x BETWEEN 429149.5 AND 432150.0
  AND y BETWEEN 561899.75 AND 563700.0
