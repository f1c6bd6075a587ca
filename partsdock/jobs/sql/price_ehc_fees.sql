SELECT submission_id, n - 1 AS pos, level_ehc_base_price AS pricing_amount,
       COLUMNS('^level_(ehc_(abmbsk|bc|nl|ns|nbqc|pei|yk)_.*)') AS '\1', 'EHC fees provided by region.' AS notes
FROM {{price_levels}}
WHERE level_pricing_method = 'ehc_based'
