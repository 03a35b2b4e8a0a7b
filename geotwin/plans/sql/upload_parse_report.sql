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
SELECT upload_id, account_id,
       CAST(max(CASE WHEN line_no = 0 THEN len(fields) - 1 END) AS INTEGER) AS n_geographies,
       CAST(count(*) FILTER (WHERE line_no > 0) AS INTEGER) AS n_weeks,
       CAST(coalesce(sum(CASE WHEN line_no > 0 THEN len(list_filter(fields[2:], lambda c: c = 'NA' OR c = '')) END), 0) AS BIGINT) AS n_missing,
       CAST(coalesce(sum(CASE WHEN line_no > 0 THEN len(list_filter(fields[2:],
            lambda c: c <> 'NA' AND c <> '' AND NOT regexp_full_match(c, '\s*[+-]?[0-9]+\s*'))) END), 0) AS BIGINT) AS n_bad,
       bool_or(CASE WHEN line_no = 0 THEN len(list_distinct(fields)) < len(fields) END) AS repeated_header
FROM lines GROUP BY 1, 2
