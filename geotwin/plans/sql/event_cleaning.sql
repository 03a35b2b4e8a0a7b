WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) AS rn FROM lead_events) t
  WHERE rn = 1),
facts AS (
  SELECT *, CAST((epoch_us(event_ts) - 1736121600000000) // 604800000000 + 1 AS INTEGER) AS week FROM firsts)
SELECT event_id, event_ts, ingest_ts, market_id, area_id,
       lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel, lead_count, revenue,
       area_id IS NOT NULL AND area_id NOT IN (SELECT area_id FROM postal_areas) AS orphan_area
FROM firsts
