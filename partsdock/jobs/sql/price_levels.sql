-- Every price level with its trimmed fields; n counts from 1.
SELECT submission_id, n::INT AS n, today, trim(COLUMNS('^level_.*'), {{white_space}}),
       trim(level_type || level_pricing_method || level_currency || level_moq_uom || level_moq_qty, {{white_space}})
           || concat(*COLUMNS('^level_(net|pl)_.*')) || level_db_base_price || level_db_discount_pct
           || level_db_effective_date || level_ehc_base_price || level_pr_promo_price || level_qt_price
           || level_td_price <> '' AS used,
       level_core_list_price || level_core_part_number <> '' AS has_core
FROM (
    SELECT submission_id, n, strftime(submitted_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS today,
           coalesce(COLUMNS('^level_.*')[n], '')
    FROM (SELECT *, generate_subscripts(level_type, 1) AS n FROM product_forms))
