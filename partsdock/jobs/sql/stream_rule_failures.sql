SELECT (submitted_at AT TIME ZONE 'UTC')::DATE AS intake_day, field_name, check_name, count(*) AS failures,
       count(DISTINCT submission_id) AS forms, min(submission_id) AS first_submission_id
FROM {{form_errors}} JOIN product_forms USING (submission_id)
GROUP BY ALL
