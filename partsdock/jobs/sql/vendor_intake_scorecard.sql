SELECT ['month', 'vendor', NULL, 'all'][grouping(shown, intake_month) + 1] AS grain, shown AS vendor, intake_month,
       count(*) AS forms,
       count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome = 'invalid') AS invalid,
       count(*) FILTER (outcome = 'vendor_mismatch') AS vendor_mismatch,
       count(*) FILTER (outcome = 'duplicate_sku') AS duplicate_sku,
       count(DISTINCT product) FILTER (outcome = 'accepted') AS accepted_products,
       accepted / nullif(forms, 0) AS acceptance_rate
FROM (
    SELECT if(vendor IN (SELECT vendor FROM vendor_registry), vendor, '(unlisted)') AS shown, outcome,
           strftime(submitted_at AT TIME ZONE 'UTC', '%Y-%m') AS intake_month, [vendor, sku] AS product
    FROM {{form_outcomes}} JOIN (SELECT submission_id, submitted_at FROM product_forms) USING (submission_id))
GROUP BY ROLLUP (shown, intake_month)
