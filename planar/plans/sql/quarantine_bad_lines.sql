-- Every line its reader rejects, with the first failing check: fields, id or number.
WITH s AS (SELECT path, line_no, line, split_part(path, '/', 1) AS kind,
              list_transform(string_split(line, ','), lambda f: regexp_replace(f, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS f0
           FROM shape_lines WHERE split_part(path, '/', 1) IN ('targets', 'queries', 'points', 'xy', 'rects', 'window') AND (split_part(path, '/', 1) <> 'window' OR (path = 'window/w.csv' AND line_no = 1))),
k AS (SELECT *, f0[1:list_max(list_transform(generate_series(1, len(f0)), lambda i: CASE WHEN f0[i] <> '' THEN i ELSE 0 END))] AS f
      FROM s),
n AS (SELECT *, len(f) AS cnt,
        CASE WHEN regexp_full_match(f[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[1] AS DOUBLE)) THEN TRY_CAST(f[1] AS DOUBLE) END AS n1,
        CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[2] AS DOUBLE)) THEN TRY_CAST(f[2] AS DOUBLE) END AS n2,
        CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END AS n3,
        CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[4] AS DOUBLE)) THEN TRY_CAST(f[4] AS DOUBLE) END AS n4,
        CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[5] AS DOUBLE)) THEN TRY_CAST(f[5] AS DOUBLE) END AS n5,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS i1
      FROM k),
r AS (SELECT path, line_no, line,
        CASE
          WHEN kind IN ('targets', 'queries') THEN
            CASE WHEN NOT (cnt = 3 OR cnt >= 5) THEN 'fields'
                 WHEN i1 IS NULL THEN 'id'
                 WHEN n2 IS NULL OR n3 IS NULL OR (cnt >= 5 AND (n4 IS NULL OR n5 IS NULL)) THEN 'number' END
          WHEN kind = 'points' THEN
            CASE WHEN cnt < 3 THEN 'fields' WHEN n2 IS NULL OR n3 IS NULL THEN 'number' END
          WHEN kind = 'xy' THEN
            CASE WHEN cnt < 2 THEN 'fields' WHEN n1 IS NULL OR n2 IS NULL THEN 'number' END
          ELSE
            CASE WHEN cnt < 4 THEN 'fields' WHEN n1 IS NULL OR n2 IS NULL OR n3 IS NULL OR n4 IS NULL THEN 'number' END
        END AS reason
      FROM n)
SELECT path, line_no, line, reason FROM r WHERE reason IS NOT NULL
