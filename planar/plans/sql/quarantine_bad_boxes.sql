-- Targets, windows and cover rectangles that cannot form a point or box.
SELECT 'target_shapes' AS source, shape_id AS id,
       CASE WHEN x1 IS NULL OR y1 IS NULL OR ((x2 IS NULL) <> (y2 IS NULL)) THEN 'null'
            ELSE 'not_finite' END AS reason
FROM target_shapes
WHERE NOT (coalesce(isfinite(x1) AND isfinite(y1), false)
           AND ((x2 IS NULL AND y2 IS NULL) OR coalesce(isfinite(x2) AND isfinite(y2), false)))
UNION ALL
SELECT 'query_windows', window_id,
       CASE WHEN x1 IS NULL OR y1 IS NULL OR x2 IS NULL OR y2 IS NULL THEN 'null' ELSE 'not_finite' END
FROM query_windows
WHERE NOT coalesce(isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2), false)
UNION ALL
SELECT 'cover_rects', rect_id,
       CASE WHEN x1 IS NULL OR y1 IS NULL OR x2 IS NULL OR y2 IS NULL THEN 'null' ELSE 'not_finite' END
FROM cover_rects
WHERE NOT coalesce(isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2), false)
