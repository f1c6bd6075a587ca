SELECT submission_id, pos, coalesce(COLUMNS(* EXCLUDE (submission_id, pos)), '')
FROM (
    SELECT submission_id, pos, vendor, sku, coalesce(code_label, level_pricing_method) AS pricing_method,
           level_currency AS currency, level_moq_uom AS moq_unit, level_moq_qty AS moq,
           if(level_price_change_type = '', 'A', level_price_change_type) AS pricing_change_type,
           level_type AS pricing_type, list_price, jobber_price, discount_pct, '' AS multiplier, pricing_amount,
           COLUMNS('^ehc_.*'), level_tier_min_qty AS tier_min_qty, level_tier_max_qty AS tier_max_qty,
           effective_date, start_date, end_date, core_part_number, core_cost, notes
    FROM (SELECT *, n - 1 AS pos FROM {{price_levels}} WHERE used OR has_core)
    JOIN {{item_master}} USING (submission_id)
    LEFT JOIN (
        {{price_net_costs}} UNION ALL BY NAME {{price_discount}} UNION ALL BY NAME {{price_ehc_fees}}
        UNION ALL BY NAME {{price_dated_offers}} UNION ALL BY NAME {{price_core}}) USING (submission_id, pos)
    LEFT JOIN code_lists ON list_name = 'pricing_method' AND code = level_pricing_method)
