SELECT submission_id, n - 1 AS pos, level_pricing_method AS method_code,
       cells[1] AS pricing_amount, cells[2] AS start_date, cells[3] AS end_date, coalesce(cells[4], '') AS notes
FROM (
    SELECT *, CASE level_pricing_method
        WHEN 'promo_pricing' THEN [level_pr_promo_price, level_pr_start_date, level_pr_end_date]
        WHEN 'quote_pricing' THEN
            [level_qt_price, level_qt_start_date, level_qt_end_date, 'Quote #: ' || nullif(level_qt_number, '')]
        WHEN 'tender_pricing' THEN
            [level_td_price, level_td_start_date, level_td_end_date, 'Tender #: ' || nullif(level_td_number, '')]
        END AS cells
    FROM {{price_levels}})
WHERE cells IS NOT NULL
