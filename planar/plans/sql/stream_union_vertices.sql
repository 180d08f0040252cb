-- Corners of the union of all arrived usable cover boxes with positive area.
-- corner lies where a vertical box edge meets a horizontal box edge; there,
-- the four open quadrants are tested against the boxes (half-open bounds).
WITH c AS (SELECT least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
           FROM cover_rects WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)),
b AS (SELECT * FROM c WHERE xmax > xmin AND ymax > ymin),
v AS (SELECT xmin AS x, ymin AS y0, ymax AS y1 FROM b UNION ALL SELECT xmax, ymin, ymax FROM b),
h AS (SELECT ymin AS y, xmin AS x0, xmax AS x1 FROM b UNION ALL SELECT ymax, xmin, xmax FROM b),
cand AS (SELECT DISTINCT v.x, h.y FROM v JOIN h ON h.y BETWEEN v.y0 AND v.y1 AND v.x BETWEEN h.x0 AND h.x1),
q AS (SELECT x, y,
        EXISTS (SELECT 1 FROM b WHERE b.xmin <= x AND x < b.xmax AND b.ymin <= y AND y < b.ymax) AS ne,
        EXISTS (SELECT 1 FROM b WHERE b.xmin < x AND x <= b.xmax AND b.ymin <= y AND y < b.ymax) AS nw,
        EXISTS (SELECT 1 FROM b WHERE b.xmin <= x AND x < b.xmax AND b.ymin < y AND y <= b.ymax) AS se,
        EXISTS (SELECT 1 FROM b WHERE b.xmin < x AND x <= b.xmax AND b.ymin < y AND y <= b.ymax) AS sw
      FROM cand)
SELECT x, y FROM q
WHERE (CAST(ne AS INTEGER) + CAST(nw AS INTEGER) + CAST(se AS INTEGER) + CAST(sw AS INTEGER)) IN (1, 3)
   OR (ne AND sw AND NOT nw AND NOT se) OR (nw AND se AND NOT ne AND NOT sw)
