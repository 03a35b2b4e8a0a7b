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
  FROM vol a JOIN vol b ON a.account_id = b.account_id AND a.geography < b.geography),
lab AS (SELECT account_id, ga || '-' || gb AS geography_combo, ga, gb FROM pairs)
SELECT account_id, geography_combo, ga AS geography_a, gb AS geography_b FROM lab
WHERE (account_id, geography_combo) IN (SELECT account_id, geography_combo FROM lab GROUP BY 1, 2 HAVING count(*) > 1)
