WITH valid AS MATERIALIZED (SELECT * FROM {{judged_forms}} WHERE ok),
owners AS (
    SELECT batch_id, first(vendor ORDER BY is_new, submission_id) AS vendor
    FROM (SELECT *, false AS is_new FROM stored_items UNION ALL BY NAME SELECT *, true AS is_new FROM valid)
    GROUP BY batch_id),
appended AS (
    SELECT * FROM valid SEMI JOIN owners USING (batch_id, vendor) ANTI JOIN stored_items USING (batch_id, sku)
    QUALIFY row_number() OVER (PARTITION BY batch_id, sku ORDER BY submission_id) = 1),
entries AS (
    SELECT 'stored' AS origin, submission_id, batch_id, vendor, sku,
           (SELECT count(DISTINCT (sheet, pos)) FROM stored_details WHERE submission_id = item.submission_id) AS detail_rows,
           (SELECT count(DISTINCT pos) FROM stored_prices WHERE submission_id = item.submission_id) AS price_rows
    FROM stored_items AS item
    UNION ALL
    SELECT 'new', submission_id, batch_id, vendor, sku, detail_rows, price_rows
    FROM appended JOIN {{form_row_counts}} USING (submission_id))
SELECT origin, submission_id, batch_id,
       row_number() OVER (PARTITION BY batch_id ORDER BY origin DESC, submission_id) AS entry_no,
       vendor, sku, detail_rows, price_rows
FROM entries
