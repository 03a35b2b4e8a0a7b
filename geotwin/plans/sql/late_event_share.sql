WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) AS rn FROM lead_events) t
  WHERE rn = 1),
facts AS (
  SELECT *, CAST((epoch_us(event_ts) - 1736121600000000) // 604800000000 + 1 AS INTEGER) AS week FROM firsts)
SELECT week, count(*) AS n_events,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 86400000000) AS n_late,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 86400000000) / count(*) AS late_share
FROM facts GROUP BY 1
