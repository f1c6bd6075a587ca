SELECT submission_id, 'level_type' AS field_name, if(len(level_type) > 0, 'none_used', 'no_levels') AS check_name,
       coalesce(len(level_type), 0)::INT AS level_count
FROM product_forms
WHERE submission_id NOT IN (SELECT submission_id FROM {{price_levels}} WHERE used)
