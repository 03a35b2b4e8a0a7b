SELECT account_id, week, geography, metric, value, report_id, reported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, week, geography, metric
                               ORDER BY reported_at DESC, report_id DESC) AS rn
  FROM account_weeks WHERE geography IS NOT NULL) t
WHERE rn = 1
