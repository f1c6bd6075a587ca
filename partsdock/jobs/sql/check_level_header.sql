SELECT submission_id, n AS level_no, field_name, if(bad_value = '', 'required', 'not_listed') AS check_name, bad_value
FROM {{level_values}}
JOIN (VALUES ('level_type', 'level_type'), ('level_pricing_method', 'pricing_method'), ('level_currency', 'currency'))
    AS lists(field_name, list) USING (field_name)
WHERE used AND (bad_value = '' OR bad_value NOT IN (SELECT code FROM code_lists WHERE list_name = list))
