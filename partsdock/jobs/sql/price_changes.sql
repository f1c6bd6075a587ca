SELECT submission_id, pos, vendor, sku, lag(submission_id) OVER line AS previous_submission_id,
       lag(amount) OVER line AS old_amount, amount AS new_amount,
       (new_amount - old_amount)::DOUBLE / nullif(old_amount, 0)::DOUBLE AS change_ratio
FROM (
    FROM {{price_rows}} WHERE amount IS NOT NULL AND pricing_change_type <> 'D'
    QUALIFY pos = max(pos) OVER (PARTITION BY vendor, sku, pricing_method, pricing_type, currency, tier_min_qty, submission_id))
WINDOW line AS (PARTITION BY vendor, sku, pricing_method, pricing_type, currency, tier_min_qty ORDER BY submission_id)
QUALIFY old_amount <> new_amount
