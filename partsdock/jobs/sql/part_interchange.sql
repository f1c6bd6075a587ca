SELECT submission_id, pos, trim(coalesce(COLUMNS(* EXCLUDE (submission_id, pos)), ''), {{white_space}})
FROM (
    SELECT submission_id, (n - 1)::INT AS pos, vendor_name AS vendor, sku,
           coalesce(int_change_type[n], '') AS change_type,
           coalesce(int_brand_label[n], '') AS brand_label,
           coalesce(int_part_number[n], '') AS part_number
    FROM (SELECT *, generate_subscripts(int_change_type, 1) AS n FROM product_forms)
    WHERE n <= len(COLUMNS('^int_.*')))
WHERE concat(*COLUMNS(* EXCLUDE (submission_id, pos, vendor, sku))) <> ''
