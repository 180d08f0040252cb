-- Usable id,x,y lines; the id is field 1 as written, before stripping.
WITH s AS (SELECT path, line_no, line, split_part(path, '/', 1) AS kind,
              list_transform(string_split(line, ','), lambda f: regexp_replace(f, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS f0
           FROM shape_lines WHERE split_part(path, '/', 1) IN ('points')),
k AS (SELECT *, f0[1:list_max(list_transform(generate_series(1, len(f0)), lambda i: CASE WHEN f0[i] <> '' THEN i ELSE 0 END))] AS f
      FROM s),
n AS (SELECT *, len(f) AS cnt,
        CASE WHEN regexp_full_match(f[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[1] AS DOUBLE)) THEN TRY_CAST(f[1] AS DOUBLE) END AS n1,
        CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[2] AS DOUBLE)) THEN TRY_CAST(f[2] AS DOUBLE) END AS n2,
        CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END AS n3,
        CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[4] AS DOUBLE)) THEN TRY_CAST(f[4] AS DOUBLE) END AS n4,
        CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[5] AS DOUBLE)) THEN TRY_CAST(f[5] AS DOUBLE) END AS n5,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS i1
      FROM k)
SELECT path, line_no, string_split(line, ',')[1] AS id, n2 AS x, n3 AS y
FROM n WHERE cnt >= 3 AND n2 IS NOT NULL AND n3 IS NOT NULL
