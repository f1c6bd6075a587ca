SELECT forms.submission_id, batch_id, vendor, sku, outcome, blocked_by,
       coalesce(detail_rows, 0) AS detail_rows, coalesce(price_rows, 0) AS price_rows
FROM {{form_outcomes}} AS forms
LEFT JOIN {{form_row_counts}} AS counts ON counts.submission_id = if(outcome = 'accepted', forms.submission_id, NULL)
