-- The verdicts without their wording for the vendor.
SELECT submission_id, count(check_name) = 0 AS ok, count(check_name)::INT AS error_count,
       coalesce(string_agg(level_no || ':' || field_name || ':' || check_name, ';' ORDER BY level_no, rank), '') AS errors
FROM product_forms LEFT JOIN {{form_errors}} USING (submission_id)
GROUP BY submission_id
