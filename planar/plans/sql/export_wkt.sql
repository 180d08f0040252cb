-- Usable cover rectangles as WKT rings with corners as stored; numbers in shortest
-- round-trip decimal text without a trailing ".0".
WITH r AS (SELECT rect_id,
                  regexp_replace(CAST(x1 AS VARCHAR), '\.0$', '') AS a, regexp_replace(CAST(y1 AS VARCHAR), '\.0$', '') AS b,
                  regexp_replace(CAST(x2 AS VARCHAR), '\.0$', '') AS c, regexp_replace(CAST(y2 AS VARCHAR), '\.0$', '') AS d
           FROM cover_rects WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2))
SELECT rect_id,
       'POLYGON ((' || a || ' ' || b || ', ' || c || ' ' || b || ', ' || c || ' ' || d || ', '
                    || a || ' ' || d || ', ' || a || ' ' || b || '))' AS wkt
FROM r
