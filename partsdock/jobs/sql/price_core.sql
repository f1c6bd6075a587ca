SELECT submission_id, n - 1 AS pos, level_core_part_number AS core_part_number, level_core_list_price AS core_cost
FROM {{price_levels}}
WHERE level_pricing_method = 'core_pricing'
