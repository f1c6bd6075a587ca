SELECT submission_id, pos, trim(coalesce(COLUMNS(* EXCLUDE (submission_id, pos)), ''), {{white_space}})
FROM (
    SELECT submission_id, (n - 1)::INT AS pos, vendor_name AS vendor, sku,
           coalesce(attr_change_type[n], '') AS change_type,
           coalesce(attr_name[n], '') AS attribute_name,
           coalesce(attr_value[n], '') AS attribute_value
    FROM (SELECT *, generate_subscripts(attr_change_type, 1) AS n FROM product_forms)
    WHERE n <= len(COLUMNS('^attr_.*')))
WHERE concat(*COLUMNS(* EXCLUDE (submission_id, pos, vendor, sku))) <> ''
