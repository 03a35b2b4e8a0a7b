WITH cells AS (
  SELECT account_id, week, geography, CAST(value AS DOUBLE) AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, week, geography
                                 ORDER BY reported_at DESC, report_id DESC) AS rn
    FROM account_weeks WHERE metric = 'leads' AND geography IS NOT NULL) t
  WHERE rn = 1),
g AS (SELECT account_id, geography, count(*) AS n_weeks, count(*) FILTER (WHERE value IS NULL) AS n_null,
             min(week) AS first_week, max(week) AS last_week FROM cells GROUP BY 1, 2),
s AS (SELECT account_id, min(week) AS lo, max(week) AS hi FROM cells GROUP BY 1)
SELECT g.account_id, g.geography, g.n_weeks, g.n_null, g.first_week, g.last_week,
       CAST(s.hi - s.lo + 1 AS BIGINT) - g.n_weeks AS n_gaps
FROM g JOIN s USING (account_id)
