SELECT submission_id, 0 AS level_no, 'quantity_size' AS field_name, 'not_numeric' AS check_name, quantity_size AS bad_value
FROM {{item_master}}
WHERE quantity_size <> '' AND NOT regexp_full_match(quantity_size, {{numeric_pattern}})
UNION ALL
SELECT submission_id, n, field_name, if(field_name = 'level_moq_uom', 'not_listed', 'not_numeric'), bad_value
FROM {{level_values}}
WHERE used AND bad_value <> '' AND (
    field_name IN ('level_moq_qty', 'level_tier_min_qty', 'level_tier_max_qty')
        AND NOT regexp_full_match(bad_value, {{numeric_pattern}})
    OR field_name = 'level_moq_uom' AND bad_value NOT IN (SELECT code FROM code_lists WHERE list_name = 'quantity_uom'))
