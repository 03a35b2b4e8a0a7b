WITH cells AS (
  SELECT account_id, week, geography, CAST(value AS DOUBLE) AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, week, geography
                                 ORDER BY reported_at DESC, report_id DESC) AS rn
    FROM account_weeks WHERE metric = 'leads' AND geography IS NOT NULL) t
  WHERE rn = 1),
vol AS (
  SELECT account_id, geography, CASE WHEN count(value) = count(*) THEN sum(value) END AS volume
  FROM cells GROUP BY 1, 2),
pairs AS (
  SELECT a.account_id, a.geography AS ga, b.geography AS gb
  FROM vol a JOIN vol b ON a.account_id = b.account_id AND a.geography < b.geography)
SELECT p.account_id, p.ga AS geography_a, p.gb AS geography_b,
       CASE WHEN va.volume IS NOT NULL AND vb.volume IS NOT NULL THEN least(va.volume, vb.volume) END AS min_geography_vol,
       va.volume / nullif(vb.volume, 0) AS pair_size
FROM pairs p JOIN vol va ON va.account_id = p.account_id AND va.geography = p.ga
JOIN vol vb ON vb.account_id = p.account_id AND vb.geography = p.gb
