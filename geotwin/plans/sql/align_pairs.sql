WITH cells AS (
  SELECT account_id, week, geography, CAST(value AS DOUBLE) AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, week, geography
                                 ORDER BY reported_at DESC, report_id DESC) AS rn
    FROM account_weeks WHERE metric = 'leads' AND geography IS NOT NULL) t
  WHERE rn = 1)
SELECT a.account_id, a.week, a.geography AS geography_a, b.geography AS geography_b,
       a.value AS value_a, b.value AS value_b, (a.value - b.value) * (a.value - b.value) AS sq_gap
FROM cells a JOIN cells b ON a.account_id = b.account_id AND a.week = b.week AND a.geography <> b.geography
