-- Match lists of query lines against target lines, with the written line.
WITH s AS (SELECT path, line_no, line, split_part(path, '/', 1) AS kind,
              list_transform(string_split(line, ','), lambda f: regexp_replace(f, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS f0
           FROM shape_lines WHERE split_part(path, '/', 1) IN ('targets', 'queries')),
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
b AS (SELECT path, line_no, i1 AS id, CASE WHEN cnt = 3 THEN 'point' ELSE 'rect' END AS kind,
             n2 AS ax, n3 AS ay, CASE WHEN cnt = 3 THEN n2 ELSE n4 END AS bx, CASE WHEN cnt = 3 THEN n3 ELSE n5 END AS by_
      FROM n WHERE (cnt = 3 OR cnt >= 5) AND i1 IS NOT NULL),
sh AS (SELECT split_part(path, '/', 1) AS side, id, least(ax, bx) AS xmin, least(ay, by_) AS ymin,
              greatest(ax, bx) AS xmax, greatest(ay, by_) AS ymax
       FROM b WHERE ax IS NOT NULL AND ay IS NOT NULL AND bx IS NOT NULL AND by_ IS NOT NULL),
m AS (SELECT q.id AS query_id, t.id AS target_id
      FROM sh q JOIN sh t ON q.side = 'queries' AND t.side = 'targets'
       AND q.xmin <= t.xmax AND t.xmin <= q.xmax AND q.ymin <= t.ymax AND t.ymin <= q.ymax),
l AS (SELECT query_id, list_sort(list(target_id)) AS target_ids FROM m GROUP BY query_id)
SELECT query_id, target_ids,
       CAST(query_id AS VARCHAR) || ',' || array_to_string(list_transform(target_ids, lambda x: CAST(x AS VARCHAR)), ',') AS line
FROM l
