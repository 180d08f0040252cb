-- Shape matches, plus a null target per window id that meets nothing.
WITH w AS (SELECT window_id, least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
       FROM query_windows WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)), t AS (SELECT shape_id, CASE WHEN x2 IS NULL AND y2 IS NULL THEN 'point' ELSE 'rect' END AS kind,
              least(x1, coalesce(x2, x1)) AS xmin, least(y1, coalesce(y2, y1)) AS ymin,
              greatest(x1, coalesce(x2, x1)) AS xmax, greatest(y1, coalesce(y2, y1)) AS ymax
       FROM target_shapes
       WHERE isfinite(x1) AND isfinite(y1)
         AND ((x2 IS NULL AND y2 IS NULL) OR (isfinite(x2) AND isfinite(y2)))), m AS (SELECT w.window_id AS query_id, t.shape_id AS target_id, t.kind
       FROM w JOIN t ON w.xmin <= t.xmax AND t.xmin <= w.xmax AND w.ymin <= t.ymax AND t.ymin <= w.ymax)
SELECT query_id, target_id FROM m
UNION ALL
SELECT DISTINCT window_id, CAST(NULL AS BIGINT) FROM w
WHERE window_id NOT IN (SELECT query_id FROM m)
