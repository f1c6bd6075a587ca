SELECT *, count(*) OVER family AS spellings, first(sku) OVER (family ORDER BY submissions DESC, sku) AS preferred_sku
FROM (
    SELECT vendor, sku,
           translate(regexp_replace(sku, '[ ._/-]', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS sku_key,
           count(*) AS submissions
    FROM stored_items GROUP BY ALL)
WHERE sku_key <> ''
WINDOW family AS (PARTITION BY vendor, sku_key)
QUALIFY spellings > 1
