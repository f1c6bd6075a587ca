WITH forms AS MATERIALIZED (
    SELECT submission_id, vendor, sku, ok, floor(epoch(submitted_at))::BIGINT AS seconds,
           row_number() OVER (PARTITION BY vendor, sku ORDER BY submission_id) AS turn
    FROM {{judged_forms}} JOIN (SELECT submission_id, submitted_at FROM product_forms) USING (submission_id)
    WHERE vendor <> '' AND sku <> '')
SELECT bad.submission_id, bad.vendor, bad.sku, fix.submission_id AS fixed_by, fix.turn - bad.turn - 1 AS failed_between,
       fix.seconds - bad.seconds AS wait_seconds
FROM (FROM forms WHERE NOT ok) AS bad
ASOF LEFT JOIN (FROM forms WHERE ok) AS fix ON bad.vendor = fix.vendor AND bad.sku = fix.sku AND bad.turn < fix.turn
