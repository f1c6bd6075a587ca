SELECT submission_id, n AS level_no, field_name, if(bad_value = '', 'required', 'not_numeric') AS check_name, bad_value
FROM {{level_values}}
WHERE method = 'ehc_based' AND prefix(field_name, 'level_ehc_') AND NOT prefix(field_name, 'level_ehc_upc_')
  AND (bad_value <> '' OR field_name = 'level_ehc_base_price') AND NOT regexp_full_match(bad_value, {{numeric_pattern}})
