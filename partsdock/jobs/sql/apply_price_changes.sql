SELECT vendor, sku, pricing_method, pricing_type, currency, tier_min_qty, submission_id, pos, pricing_amount, core_cost,
       effective_date, start_date, end_date, count(*) OVER line AS changes
FROM {{price_rows}}
WHERE pricing_change_type IN ('A', 'M', 'D', '') AND pricing_method <> ''
WINDOW line AS (PARTITION BY vendor, sku, pricing_method, pricing_type, currency, tier_min_qty)
QUALIFY row_number() OVER (line ORDER BY submission_id DESC, pos DESC) = 1 AND pricing_change_type <> 'D'
