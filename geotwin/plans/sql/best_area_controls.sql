WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) AS rn FROM lead_events) t
  WHERE rn = 1),
facts AS (
  SELECT *, CAST((epoch_us(event_ts) - 1736121600000000) // 604800000000 + 1 AS INTEGER) AS week FROM firsts),
agg AS (SELECT area_id, week, sum(lead_count) AS leads FROM facts WHERE area_id IS NOT NULL GROUP BY 1, 2),
pan AS (SELECT p.area_id, p.market_id, w.week, CAST(coalesce(a.leads, 0) AS DOUBLE) AS v
        FROM postal_areas p CROSS JOIN range(1, 105) w(week)
        LEFT JOIN agg a ON a.area_id = p.area_id AND a.week = w.week),
d AS (SELECT *, coalesce(v - lag(v) OVER (PARTITION BY area_id ORDER BY week), 0) AS dv FROM pan),
o AS (SELECT a.area_id, b.area_id AS control_area_id, a.market_id,
             sum((a.dv - b.dv) * (a.dv - b.dv)) FILTER (WHERE a.week <> 1) AS p
      FROM d a JOIN d b ON a.market_id = b.market_id AND a.week = b.week AND a.area_id <> b.area_id
      GROUP BY 1, 2, 3)
SELECT area_id, CAST(rk AS INTEGER) AS rank, control_area_id, market_id, p AS trend_distance FROM (
  SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY p, control_area_id) AS rk FROM o) t
WHERE rk <= 10
