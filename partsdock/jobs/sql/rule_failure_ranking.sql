SELECT vendor,
       row_number() OVER (PARTITION BY vendor ORDER BY count(DISTINCT submission_id) DESC, field_name, check_name)::INT AS place,
       field_name, check_name, count(*) AS failures, count(DISTINCT submission_id) AS forms,
       count(DISTINCT submission_id) FILTER (rules = 1) AS sole_cause_forms
FROM (SELECT *, count(DISTINCT (field_name, check_name)) OVER (PARTITION BY submission_id) AS rules FROM {{form_errors}})
JOIN {{item_master}} USING (submission_id)
GROUP BY vendor, field_name, check_name
QUALIFY place <= 3
