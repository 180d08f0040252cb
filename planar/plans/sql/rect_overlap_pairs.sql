-- Same-sheet pairs of usable cover boxes with a positive overlap area.
WITH c AS (SELECT rect_id, sheet, least(x1, x2) AS xmin, least(y1, y2) AS ymin,
                  greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
           FROM cover_rects WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2))
SELECT a.sheet, a.rect_id AS rect_id_a, b.rect_id AS rect_id_b,
       (least(a.xmax, b.xmax) - greatest(a.xmin, b.xmin))
     * (least(a.ymax, b.ymax) - greatest(a.ymin, b.ymin)) AS overlap_area
FROM c a JOIN c b ON a.sheet = b.sheet AND a.rect_id < b.rect_id
WHERE least(a.xmax, b.xmax) - greatest(a.xmin, b.xmin) > 0
  AND least(a.ymax, b.ymax) - greatest(a.ymin, b.ymin) > 0
