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
          FROM wide_uploads) u) t)
SELECT upload_id, CAST(line_no AS INTEGER) AS line_no, CASE WHEN regexp_full_match(fields[1], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(fields[1]) AS BIGINT) END AS week,
       list_transform(fields[2:], lambda c: CASE WHEN regexp_full_match(c, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(c) AS BIGINT) END) AS cells
FROM lines WHERE line_no > 0
