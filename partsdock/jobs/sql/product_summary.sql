SELECT submission_id, vendor, sku, product_status, coalesce(methods, '') AS pricing_methods
FROM {{item_master}}
LEFT JOIN (
    SELECT submission_id, string_agg(DISTINCT pricing_method, ', ' ORDER BY pricing_method) AS methods
    FROM {{pricing_table}} GROUP BY submission_id) USING (submission_id)
