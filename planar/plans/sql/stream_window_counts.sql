-- Running count of arrived point rows per usable window id, zero included.
WITH w AS (SELECT window_id, least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
       FROM query_windows WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2))
SELECT i.window_id AS query_id, count(p.point_id) AS points
FROM (SELECT window_id, xmin, ymin, xmax, ymax FROM w) i
LEFT JOIN geo_points p
  ON isfinite(p.x) AND isfinite(p.y)
 AND p.x BETWEEN i.xmin AND i.xmax AND p.y BETWEEN i.ymin AND i.ymax
GROUP BY i.window_id
