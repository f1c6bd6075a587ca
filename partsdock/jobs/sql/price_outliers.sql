WITH priced AS (
    FROM {{price_rows}} JOIN (SELECT submission_id, unspsc FROM stored_items) USING (submission_id)
    WHERE amount > 0 AND unspsc <> '')
SELECT submission_id, pos, vendor, sku, unspsc, amount, peer_median, peer_count,
       CASE WHEN amount > 5 * peer_median THEN 'high' WHEN 5 * amount < peer_median THEN 'low' END AS finding
FROM priced
JOIN (
    SELECT unspsc, currency, pricing_type, count(*) AS peer_count,
           list(amount ORDER BY amount)[(count(*) + 1) // 2] AS peer_median
    FROM priced GROUP BY unspsc, currency, pricing_type) USING (unspsc, currency, pricing_type)
WHERE peer_count >= 10 AND finding IS NOT NULL
