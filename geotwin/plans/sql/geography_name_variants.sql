WITH sp AS (
  SELECT geography, count(*) AS n_rows FROM account_weeks WHERE geography IS NOT NULL GROUP BY 1),
mk AS (SELECT market_id, market_name, lower(nfc_normalize(regexp_replace(regexp_replace(market_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS nf FROM markets)
SELECT sp.geography, mk.market_id, mk.market_name, sp.n_rows
FROM sp JOIN mk ON lower(nfc_normalize(regexp_replace(regexp_replace(sp.geography, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) = mk.nf
WHERE sp.geography NOT IN (SELECT market_name FROM markets)
