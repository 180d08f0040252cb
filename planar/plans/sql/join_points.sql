-- Every (usable window row, usable point row) with the point in or on the window.
WITH w AS (SELECT window_id, least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
       FROM query_windows WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2))
SELECT w.window_id AS query_id, p.point_id AS target_id
FROM w JOIN geo_points p
  ON isfinite(p.x) AND isfinite(p.y)
 AND p.x BETWEEN w.xmin AND w.xmax AND p.y BETWEEN w.ymin AND w.ymax
