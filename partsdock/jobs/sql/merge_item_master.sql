WITH old AS (
    SELECT vendor, sku, submission_id, coalesce(COLUMNS(* EXCLUDE (vendor, sku, submission_id, batch_id, stored_at)), '')
    FROM stored_items QUALIFY submission_id = max(submission_id) OVER (PARTITION BY vendor, sku)),
new AS (
    SELECT * EXCLUDE (batch_id, ok, outcome, blocked_by) FROM {{form_outcomes}} WHERE outcome = 'accepted'
    QUALIFY submission_id = max(submission_id) OVER (PARTITION BY vendor, sku))
SELECT vendor, sku,
       CASE WHEN NOT is_new THEN 'kept'
            WHEN count(*) OVER product = 1 THEN 'inserted'
            WHEN count(DISTINCT (unspsc, hazmat_flag, product_status, barcode_type, barcode_number, quantity_uom,
                                 quantity_size, vmrs_code)) OVER product = 1 THEN 'unchanged'
            ELSE 'updated' END AS merge_action,
       * EXCLUDE (vendor, sku, is_new)
FROM (SELECT *, false AS is_new FROM old UNION ALL BY NAME SELECT *, true AS is_new FROM new)
WINDOW product AS (PARTITION BY vendor, sku)
QUALIFY is_new = max(is_new) OVER product
