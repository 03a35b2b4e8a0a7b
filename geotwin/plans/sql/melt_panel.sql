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
hdr AS (SELECT upload_id, fields AS header FROM lines WHERE line_no = 0),
cells AS (
  SELECT l.upload_id, l.line_no, l.fields, h.header, unnest(range(2, len(h.header) + 1)) AS i
  FROM lines l JOIN hdr h USING (upload_id) WHERE l.line_no > 0)
SELECT upload_id, CAST(line_no AS INTEGER) AS line_no, CAST(i - 1 AS INTEGER) AS position,
       CASE WHEN regexp_full_match(fields[1], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(fields[1]) AS BIGINT) END AS week, header[i] AS geography,
       CASE WHEN regexp_full_match(fields[i], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(fields[i]) AS BIGINT) END AS value
FROM cells
