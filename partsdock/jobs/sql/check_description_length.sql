SELECT submission_id, (n - 1)::INT AS pos, 'desc_value' AS field_name, 'too_long' AS check_name,
       trim(code, {{white_space}}) AS desc_code, length(trim(text, {{white_space}}))::INT AS value_length
FROM (
    SELECT submission_id, generate_subscripts(desc_code, 1) AS n, unnest(desc_code) AS code, unnest(desc_value) AS text
    FROM product_forms)
WHERE desc_code IN ('DES', 'SHO') AND value_length > 40
