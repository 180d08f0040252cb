-- Five ring positions per usable cover rectangle, corners as stored.
SELECT rect_id, CAST(s.seq AS INTEGER) AS seq,
       CASE WHEN s.seq IN (1, 2) THEN x2 ELSE x1 END AS x,
       CASE WHEN s.seq IN (2, 3) THEN y2 ELSE y1 END AS y
FROM cover_rects, range(5) AS s(seq)
WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
