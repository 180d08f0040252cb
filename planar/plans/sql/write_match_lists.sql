-- One line per usable window id in numeric order: the id, then its sorted matching
-- target ids, or NULL when it meets nothing.
WITH w AS (SELECT window_id, least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
       FROM query_windows WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)), t AS (SELECT shape_id, least(x1, coalesce(x2, x1)) AS xmin, least(y1, coalesce(y2, y1)) AS ymin,
              greatest(x1, coalesce(x2, x1)) AS xmax, greatest(y1, coalesce(y2, y1)) AS ymax
       FROM target_shapes
       WHERE isfinite(x1) AND isfinite(y1)
         AND ((x2 IS NULL AND y2 IS NULL) OR (isfinite(x2) AND isfinite(y2)))),
m AS (SELECT w.window_id AS query_id, t.shape_id AS target_id
      FROM w JOIN t ON w.xmin <= t.xmax AND t.xmin <= w.xmax AND w.ymin <= t.ymax AND t.ymin <= w.ymax),
l AS (SELECT query_id, list_sort(list(target_id)) AS ids FROM m GROUP BY query_id),
i AS (SELECT DISTINCT window_id FROM w)
SELECT CAST(row_number() OVER (ORDER BY i.window_id) AS INTEGER) AS line_no,
       CAST(i.window_id AS VARCHAR) || ',' ||
       coalesce(array_to_string(list_transform(l.ids, lambda x: CAST(x AS VARCHAR)), ','), 'NULL') AS line
FROM i LEFT JOIN l ON l.query_id = i.window_id
