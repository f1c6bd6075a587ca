WITH changes AS (
    SELECT *, product_status IS DISTINCT FROM
        lag(product_status) OVER (PARTITION BY vendor, sku ORDER BY stored_at, submission_id) AS starts_run
    FROM stored_items WHERE product_status <> '')
SELECT vendor, sku, version_no, product_status, min(stored_at) AS valid_from,
       lead(min(stored_at)) OVER (PARTITION BY vendor, sku ORDER BY version_no) AS valid_to, count(*) AS submissions
FROM (
    SELECT *, (sum(starts_run::INT) OVER (PARTITION BY vendor, sku ORDER BY stored_at, submission_id))::INT AS version_no
    FROM changes)
GROUP BY vendor, sku, version_no, product_status
