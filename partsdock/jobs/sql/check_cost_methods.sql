SELECT submission_id, n AS level_no, field_name,
       CASE WHEN bad_value = '' THEN 'required'
            WHEN suffix(field_name, 'date') THEN CASE WHEN bad_value < today THEN 'in_past' END
            WHEN NOT regexp_full_match(bad_value, {{numeric_pattern}}) THEN 'not_numeric'
            WHEN field_name = 'level_db_discount_pct' AND NOT isnan(number) AND (number < 0 OR number > 1) THEN 'out_of_range'
       END AS check_name,
       bad_value
FROM (SELECT *, try_cast(replace(bad_value, '_', '') AS DOUBLE) AS number FROM {{level_values}})
WHERE check_name IS NOT NULL AND field_name <> 'level_db_list_price_opt' AND prefix(field_name,
    CASE method WHEN 'net_cost' THEN 'level_net_' WHEN 'price_levels' THEN 'level_pl_' WHEN 'discount_based' THEN 'level_db_' END)
