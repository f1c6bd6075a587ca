SELECT submission_id, n AS level_no, field_name,
       CASE WHEN bad_value = '' THEN 'required'
            WHEN suffix(field_name, 'price') AND NOT regexp_full_match(bad_value, {{numeric_pattern}}) THEN 'not_numeric'
            WHEN suffix(field_name, 'end_date') AND bad_value
                < max(bad_value) FILTER (suffix(field_name, 'start_date')) OVER (PARTITION BY submission_id, n)
            THEN 'before_start' END AS check_name,
       bad_value
FROM {{level_values}}
WHERE NOT suffix(field_name, 'number') AND prefix(field_name,
    CASE method WHEN 'promo_pricing' THEN 'level_pr_' WHEN 'quote_pricing' THEN 'level_qt_' WHEN 'tender_pricing' THEN 'level_td_' END)
QUALIFY check_name IS NOT NULL
