WITH cells AS (
  SELECT account_id, week, geography, CAST(value AS DOUBLE) AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, week, geography
                                 ORDER BY reported_at DESC, report_id DESC) AS rn
    FROM account_weeks WHERE metric = 'leads' AND geography IS NOT NULL) t
  WHERE rn = 1),
vol AS (
  SELECT account_id, geography, CASE WHEN count(value) = count(*) THEN sum(value) END AS volume
  FROM cells GROUP BY 1, 2),
grp AS (
  SELECT a.account_id, a.geography AS m1, b.geography AS m2, c.geography AS m3
  FROM vol a JOIN vol b ON a.account_id = b.account_id AND a.geography < b.geography
  JOIN vol c ON c.account_id = a.account_id AND b.geography < c.geography),
gs AS (
  SELECT g.account_id, g.m1, g.m2, g.m3, x.week, x.value + y.value + z.value AS value
  FROM grp g JOIN cells x ON x.account_id = g.account_id AND x.geography = g.m1
  LEFT JOIN cells y ON y.account_id = g.account_id AND y.geography = g.m2 AND y.week = x.week
  LEFT JOIN cells z ON z.account_id = g.account_id AND z.geography = g.m3 AND z.week = x.week)
SELECT account_id, m1, m2, m3, week, value,
       coalesce(value - lag(value) OVER (PARTITION BY account_id, m1, m2, m3 ORDER BY week), 0) AS diff
FROM gs
