WITH cells AS (
  SELECT account_id, week, geography, CAST(value AS DOUBLE) AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, week, geography
                                 ORDER BY reported_at DESC, report_id DESC) AS rn
    FROM account_weeks WHERE metric = 'leads' AND geography IS NOT NULL) t
  WHERE rn = 1),
d AS (
  SELECT account_id, week, geography, value,
         coalesce(value - lag(value) OVER (PARTITION BY account_id, geography ORDER BY week), 0) AS diff,
         min(week) OVER (PARTITION BY account_id) AS first_week
  FROM cells)
SELECT account_id, week, geography, value, diff FROM d
