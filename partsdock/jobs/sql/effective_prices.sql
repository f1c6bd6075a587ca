WITH priced AS (FROM {{price_rows}} WHERE amount IS NOT NULL)
SELECT vendor, sku, pricing_type, currency, tier_min_qty, submission_id, effective_day AS effective_date,
       amount AS regular_price, promo_price
FROM (
    FROM priced WHERE effective_day <= DATE '2025-03-01'
    QUALIFY row_number() OVER (
        PARTITION BY vendor, sku, pricing_type, currency, tier_min_qty
        ORDER BY effective_day DESC, submission_id DESC, pos DESC) = 1)
LEFT JOIN (
    SELECT vendor, sku, pricing_type, currency, min(amount) AS promo_price FROM priced
    WHERE pricing_method = 'Promo Pricing' AND pricing_change_type <> 'D' AND DATE '2025-03-01' BETWEEN first_day AND last_day
    GROUP BY ALL) USING (vendor, sku, pricing_type, currency)
WHERE pricing_change_type <> 'D'
