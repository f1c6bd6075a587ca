SELECT vendor, sku, submission_id, batch_id, product_status, barcode_number, count(*) OVER (PARTITION BY vendor, sku) AS versions
FROM {{form_outcomes}} JOIN (SELECT submission_id, submitted_at FROM product_forms) USING (submission_id)
WHERE outcome = 'accepted'
QUALIFY row_number() OVER (PARTITION BY vendor, sku ORDER BY submitted_at DESC, submission_id DESC) = 1
