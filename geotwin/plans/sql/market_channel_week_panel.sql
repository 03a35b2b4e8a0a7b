WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) AS rn FROM lead_events) t
  WHERE rn = 1),
facts AS (
  SELECT *, CAST((epoch_us(event_ts) - 1736121600000000) // 604800000000 + 1 AS INTEGER) AS week FROM firsts)
SELECT market_id, coalesce(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), 'unknown') AS channel, week,
       CAST(coalesce(sum(lead_count), 0) AS BIGINT) AS leads, count(*) AS n_events
FROM facts WHERE market_id IS NOT NULL GROUP BY 1, 2, 3
