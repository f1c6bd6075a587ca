SELECT submission_id, batch_id, trim(coalesce(COLUMNS(* EXCLUDE (submission_id, batch_id)), ''), {{white_space}})
FROM (
    SELECT submission_id, batch_id, vendor_name AS vendor, sku, unspsc_code AS unspsc, hazmat_flag, product_status,
           barcode_type, barcode_number, quantity_uom, quantity_size, vmrs_code
    FROM product_forms)
