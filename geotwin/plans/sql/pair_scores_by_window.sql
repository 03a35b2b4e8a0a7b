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
ends AS (SELECT CAST(e AS INTEGER) AS e FROM range(26, 104) r(e)),
o AS (SELECT x.e + 1 AS start_week, a.g AS ga, b.g AS gb,
             sum((a.v - b.v) * (a.v - b.v)) AS l,
             sum((a.dv - b.dv) * (a.dv - b.dv)) FILTER (WHERE a.week > x.e - 25) AS p
      FROM ends x JOIN d a ON a.week BETWEEN x.e - 25 AND x.e
      JOIN d b ON b.week = a.week AND a.market_id <> b.market_id
      GROUP BY 1, 2, 3),
s AS (SELECT start_week, avg(l) AS ml, stddev_samp(l) AS sl, avg(p) AS mp, stddev_samp(p) AS sp FROM o GROUP BY 1)
SELECT CAST(o.start_week AS INTEGER) AS start_week, ga AS geography_a, gb AS geography_b, l AS level_distance, p AS trend_distance,
       round((s.ml - l) / nullif(s.sl, 0), 6) + 0.0 AS vol_diff_metric,
       round((s.mp - p) / nullif(s.sp, 0), 6) + 0.0 AS parallelism_metric
FROM o JOIN s ON s.start_week = o.start_week
WHERE ga < gb
