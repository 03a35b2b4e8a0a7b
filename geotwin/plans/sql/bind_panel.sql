WITH cells AS (
  SELECT account_id, week, geography, CAST(value AS DOUBLE) AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, week, geography
                                 ORDER BY reported_at DESC, report_id DESC) AS rn
    FROM account_weeks WHERE metric = 'leads' AND geography IS NOT NULL) t
  WHERE rn = 1)
SELECT account_id, CAST(week AS BIGINT) AS time, geography, value FROM cells
