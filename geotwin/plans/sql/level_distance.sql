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
  FROM cells),
vol AS (
  SELECT account_id, geography, CASE WHEN count(value) = count(*) THEN sum(value) END AS volume
  FROM cells GROUP BY 1, 2),
ordered AS (
  SELECT a.account_id, a.geography AS ga, b.geography AS gb,
         CASE WHEN count(a.value - b.value) = count(*)
              THEN sum((a.value - b.value) * (a.value - b.value)) END AS l,
         count(*) AS nl,
         sum((a.diff - b.diff) * (a.diff - b.diff)) FILTER (WHERE a.week <> a.first_week) AS p,
         count(*) FILTER (WHERE a.week <> a.first_week) AS np
  FROM d a JOIN d b ON a.account_id = b.account_id AND a.week = b.week AND a.geography <> b.geography
  GROUP BY 1, 2, 3),
perm AS (
  SELECT a.account_id, a.geography AS ga, b.geography AS gb
  FROM vol a JOIN vol b ON a.account_id = b.account_id AND a.geography <> b.geography)
SELECT p.account_id, p.ga AS geography_a, p.gb AS geography_b, o.l AS level_distance, coalesce(o.nl, 0) AS n_periods
FROM perm p LEFT JOIN ordered o ON o.account_id = p.account_id AND o.ga = p.ga AND o.gb = p.gb
