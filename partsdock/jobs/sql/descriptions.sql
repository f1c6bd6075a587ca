SELECT submission_id, pos, trim(coalesce(COLUMNS(* EXCLUDE (submission_id, pos)), ''), {{white_space}})
FROM (
    SELECT submission_id, (n - 1)::INT AS pos, vendor_name AS vendor, sku,
           coalesce(desc_change_type[n], '') AS change_type,
           coalesce(desc_code[n], '') AS description_code,
           coalesce(desc_value[n], '') AS description_value,
           coalesce(desc_sequence[n], '') AS description_sequence
    FROM (SELECT *, generate_subscripts(desc_change_type, 1) AS n FROM product_forms)
    WHERE n <= len(COLUMNS('^desc_.*')))
WHERE concat(*COLUMNS(* EXCLUDE (submission_id, pos, vendor, sku))) <> ''
