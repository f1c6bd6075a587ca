SELECT submission_id, pos, vendor, sku,
       CASE WHEN tier_max < tier_min THEN 'inverted' WHEN tier_min <= reach THEN 'overlap'
            WHEN tier_min > reach + 1 THEN 'gap' END AS finding,
       tier_min, tier_max
FROM (
    SELECT *, try_cast(tier_min_qty AS BIGINT) AS tier_min, try_cast(tier_max_qty AS BIGINT) AS tier_max,
           max(coalesce(tier_max, 9999999999999)) OVER (
               PARTITION BY submission_id, pricing_method, pricing_type, currency, coalesce(tier_max < tier_min, false)
               ORDER BY tier_min, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM {{price_rows}}
    WHERE regexp_full_match(tier_min_qty, '[0-9]{1,12}') AND regexp_full_match(tier_max_qty, '[0-9]{0,12}'))
WHERE finding IS NOT NULL
