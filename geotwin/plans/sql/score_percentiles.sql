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
stats AS (
  SELECT account_id, avg(l) AS ml, stddev_samp(l) AS sl, avg(p) AS mp, stddev_samp(p) AS sp
  FROM ordered GROUP BY 1),
pairs AS (
  SELECT a.account_id, a.geography AS ga, b.geography AS gb
  FROM vol a JOIN vol b ON a.account_id = b.account_id AND a.geography < b.geography),
scores AS (
  SELECT pr.account_id, pr.ga || '-' || pr.gb AS geography_combo, pr.ga AS geography_a, pr.gb AS geography_b,
         va.volume AS geography_a_volume, vb.volume AS geography_b_volume,
         CASE WHEN va.volume IS NOT NULL AND vb.volume IS NOT NULL THEN least(va.volume, vb.volume) END
           AS min_geography_vol,
         va.volume / nullif(vb.volume, 0) AS pair_size,
         (s.ml - o.l) / nullif(s.sl, 0) AS vol_diff_metric,
         (s.mp - o.p) / nullif(s.sp, 0) AS parallelism_metric
  FROM pairs pr
  LEFT JOIN ordered o ON o.account_id = pr.account_id AND o.ga = pr.ga AND o.gb = pr.gb
  LEFT JOIN stats s ON s.account_id = pr.account_id
  LEFT JOIN vol va ON va.account_id = pr.account_id AND va.geography = pr.ga
  LEFT JOIN vol vb ON vb.account_id = pr.account_id AND vb.geography = pr.gb),
pv AS (SELECT account_id, geography_a, geography_b,
              percent_rank() OVER (PARTITION BY account_id ORDER BY vol_diff_metric) AS p
       FROM scores WHERE vol_diff_metric IS NOT NULL),
pp AS (SELECT account_id, geography_a, geography_b,
              percent_rank() OVER (PARTITION BY account_id ORDER BY parallelism_metric) AS p
       FROM scores WHERE parallelism_metric IS NOT NULL)
SELECT s.account_id, s.geography_a, s.geography_b, pv.p AS vol_diff_pct, pp.p AS parallelism_pct
FROM scores s
LEFT JOIN pv USING (account_id, geography_a, geography_b)
LEFT JOIN pp USING (account_id, geography_a, geography_b)
