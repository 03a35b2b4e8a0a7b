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
t AS (SELECT DISTINCT test_id, market_id, arm, start_week, end_week FROM geo_tests),
conf AS (SELECT test_id, market_id FROM t GROUP BY 1, 2 HAVING count(DISTINCT arm) > 1),
kept AS (SELECT * FROM t WHERE (test_id, market_id) NOT IN (SELECT test_id, market_id FROM conf)),
span AS (SELECT test_id, min(start_week) AS sw, min(coalesce(end_week, 104)) AS ew FROM t GROUP BY 1),
cnt AS (SELECT test_id, CAST(count(DISTINCT market_id) FILTER (WHERE arm = 'test') AS INTEGER) AS nt,
               CAST(count(DISTINCT market_id) FILTER (WHERE arm = 'control') AS INTEGER) AS nc FROM kept GROUP BY 1),
ser AS (SELECT k.test_id, k.arm, p.week, CAST(sum(p.leads) AS DOUBLE) AS v
        FROM kept k JOIN mpanel p ON p.market_id = k.market_id GROUP BY 1, 2, 3),
m AS (SELECT s.test_id,
             avg(v) FILTER (WHERE arm = 'test' AND week < sw) AS test_pre,
             avg(v) FILTER (WHERE arm = 'test' AND week BETWEEN sw AND ew) AS test_post,
             avg(v) FILTER (WHERE arm = 'control' AND week < sw) AS control_pre,
             avg(v) FILTER (WHERE arm = 'control' AND week BETWEEN sw AND ew) AS control_post
      FROM ser s JOIN span USING (test_id) GROUP BY 1)
SELECT span.test_id, coalesce(nt, 0) AS n_test_markets, coalesce(nc, 0) AS n_control_markets,
       test_pre, test_post, control_pre, control_post,
       (test_post - test_pre) - (control_post - control_pre) AS did
FROM span LEFT JOIN cnt USING (test_id) LEFT JOIN m USING (test_id)
