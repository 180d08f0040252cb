-- Usable point rows held by at least one usable cover box.
WITH c AS (SELECT least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
       FROM cover_rects WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2))
SELECT point_id, dataset, x, y FROM geo_points p
WHERE isfinite(x) AND isfinite(y)
  AND EXISTS (SELECT 1 FROM c WHERE p.x BETWEEN c.xmin AND c.xmax AND p.y BETWEEN c.ymin AND c.ymax)
