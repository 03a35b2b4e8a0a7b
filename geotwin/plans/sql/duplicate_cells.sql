SELECT account_id, week, geography, metric, count(*) AS n_reports,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values,
       max(reported_at) AS last_reported_at
FROM account_weeks WHERE geography IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
