-- Cover rectangles with four finite corners as min/max boxes.
SELECT rect_id, sheet,
       least(x1, x2) AS xmin, least(y1, y2) AS ymin,
       greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
FROM cover_rects
WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
