WITH lines AS (
  SELECT upload_id, account_id, line_no - 1 AS line_no,
         list_transform(
           regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                     THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM (
    SELECT upload_id, account_id, unnest(ls) AS line, generate_subscripts(ls, 1) AS line_no
    FROM (SELECT upload_id, account_id,
                 list_filter(string_split_regex(content, '\r?\n'), lambda x: x <> '') AS ls
          FROM wide_uploads) u) t),
h AS (SELECT upload_id, CAST(p - 1 AS INTEGER) AS position, name,
             regexp_replace(name, '[^A-Za-z0-9._]', '.', 'g') AS d
      FROM (SELECT upload_id, unnest(fields) AS name, generate_subscripts(fields, 1) AS p FROM lines WHERE line_no = 0) x),
s AS (SELECT *, CASE WHEN regexp_matches(d, '^([0-9_]|$)') THEN 'X' || d ELSE d END AS s FROM h)
SELECT upload_id, position, name,
       CASE WHEN k = 0 THEN s ELSE s || '.' || CAST(k AS VARCHAR) END AS syntactic_name
FROM (SELECT *, row_number() OVER (PARTITION BY upload_id, s ORDER BY position) - 1 AS k FROM s) y
