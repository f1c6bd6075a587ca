-- Every stored price once, with '' for null, its plain amount and its proper dates.
SELECT DISTINCT submission_id, pos, coalesce(COLUMNS(* EXCLUDE (submission_id, pos, batch_id, stored_at)), ''),
       CASE WHEN regexp_full_match(pricing_amount, '[0-9]{1,12}(\.[0-9]{1,4})?') THEN pricing_amount::DECIMAL(18, 4) END AS amount,
       CASE WHEN regexp_full_match(effective_date, {{day_pattern}}) THEN try_cast(effective_date AS DATE) END AS effective_day,
       CASE WHEN regexp_full_match(start_date, {{day_pattern}}) THEN try_cast(start_date AS DATE) END AS first_day,
       CASE WHEN regexp_full_match(end_date, {{day_pattern}}) THEN try_cast(end_date AS DATE) END AS last_day
FROM stored_prices
