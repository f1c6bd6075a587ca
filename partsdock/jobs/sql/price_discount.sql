SELECT submission_id, n - 1 AS pos, level_db_list_price_opt AS list_price, level_db_discount_pct AS discount_pct,
       CASE WHEN NOT (regexp_full_match(base, {{numeric_pattern}}) AND regexp_full_match(rate, {{numeric_pattern}})) THEN base
            WHEN isnan(net) THEN 'nan'
            WHEN isfinite(net) AND abs(net) >= 1e16 THEN net::BIGNUM::VARCHAR || '.0000'
            ELSE printf('%.4f', net) END AS pricing_amount,
       level_db_effective_date AS effective_date
FROM (
    SELECT *, level_db_base_price AS base, coalesce(nullif(level_db_discount_pct, ''), '0') AS rate,
           try_cast(replace(base, '_', '') AS DOUBLE) * (1 - try_cast(replace(rate, '_', '') AS DOUBLE)) AS net
    FROM {{price_levels}} WHERE level_pricing_method = 'discount_based')
