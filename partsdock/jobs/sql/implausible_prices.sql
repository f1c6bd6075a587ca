SELECT submission_id, pos, vendor, sku, unnest(list_filter([
    if(NOT (isfinite(figures[1]) AND isfinite(figures[2]) AND isfinite(figures[3]) AND isfinite(figures[4])), 'not_finite', ''),
    if(list_min(figures) < 0, 'negative', ''),
    if(figures[1] = 0, 'zero_amount', ''),
    if(figures[1] > figures[2] AND NOT isnan(figures[1]), 'net_above_list', ''),
    if(figures[3] > figures[2] AND NOT isnan(figures[3]), 'jobber_above_list', ''),
    if(effective_date <> '' AND effective_day IS NULL OR start_date <> '' AND first_day IS NULL
       OR end_date <> '' AND last_day IS NULL, 'improper_date', '')], lambda name: name <> '')) AS finding
FROM (
    SELECT *, list_transform(
        [pricing_amount, list_price, jobber_price, core_cost],
        lambda text: if(regexp_full_match(text, pattern), try_cast(replace(text, '_', '') AS DOUBLE), NULL)) AS figures
    FROM (SELECT *, {{numeric_pattern}} AS pattern FROM {{price_rows}}))
