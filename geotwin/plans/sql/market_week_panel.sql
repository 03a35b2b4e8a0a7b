WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) AS rn FROM lead_events) t
  WHERE rn = 1),
facts AS (
  SELECT *, CAST((epoch_us(event_ts) - 1736121600000000) // 604800000000 + 1 AS INTEGER) AS week FROM firsts),
grid AS (
  SELECT m.market_id, m.market_name, w.week FROM markets m CROSS JOIN range(1, 105) w(week)),
agg AS (
  SELECT market_id, week, CAST(coalesce(sum(lead_count), 0) AS BIGINT) AS leads, count(*) AS n_events
  FROM facts WHERE market_id IS NOT NULL GROUP BY 1, 2),
mpanel AS (
  SELECT g.market_id, g.market_name, CAST(g.week AS INTEGER) AS week,
         CAST(coalesce(a.leads, 0) AS BIGINT) AS leads, CAST(coalesce(a.n_events, 0) AS BIGINT) AS n_events
  FROM grid g LEFT JOIN agg a ON a.market_id = g.market_id AND a.week = g.week)
SELECT * FROM mpanel
