SELECT submission_id, pos, trim(coalesce(COLUMNS(* EXCLUDE (submission_id, pos)), ''), {{white_space}})
FROM (
    SELECT submission_id, (n - 1)::INT AS pos, vendor_name AS vendor, sku,
           coalesce(ext_change_type[n], '') AS change_type,
           coalesce(ext_code[n], '') AS info_code,
           coalesce(ext_value[n], '') AS info_value
    FROM (SELECT *, generate_subscripts(ext_change_type, 1) AS n FROM product_forms)
    WHERE n <= len(COLUMNS('^ext_.*')))
WHERE concat(*COLUMNS(* EXCLUDE (submission_id, pos, vendor, sku))) <> ''
