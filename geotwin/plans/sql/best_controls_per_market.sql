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
  FROM grid g LEFT JOIN agg a ON a.market_id = g.market_id AND a.week = g.week),
d AS (SELECT market_name AS g, market_id, week, CAST(leads AS DOUBLE) AS v,
             coalesce(CAST(leads AS DOUBLE) - lag(CAST(leads AS DOUBLE)) OVER (PARTITION BY market_id ORDER BY week), 0) AS dv
      FROM mpanel),
o AS (SELECT a.g AS ga, b.g AS gb, a.market_id AS ia, b.market_id AS ib,
             sum((a.v - b.v) * (a.v - b.v)) AS l,
             sum((a.dv - b.dv) * (a.dv - b.dv)) FILTER (WHERE a.week <> 1) AS p
      FROM d a JOIN d b ON a.week = b.week AND a.market_id <> b.market_id GROUP BY 1, 2, 3, 4)
SELECT market_id, CAST(rk AS INTEGER) AS rank, control_market_id, trend_distance FROM (
  SELECT ia AS market_id, ib AS control_market_id, p AS trend_distance,
         row_number() OVER (PARTITION BY ia ORDER BY p, ib) AS rk FROM o) t
WHERE rk <= 5
