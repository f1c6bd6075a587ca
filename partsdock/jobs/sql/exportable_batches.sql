WITH lines AS (
    SELECT DISTINCT batch_id, submission_id, pos, NULL AS sheet FROM stored_prices
    UNION ALL SELECT DISTINCT batch_id, submission_id, pos, sheet FROM stored_details)
SELECT batch_id,
       (SELECT count(*) FROM stored_items WHERE batch_id = batch.batch_id) AS item_rows,
       (SELECT count(*) FROM lines WHERE batch_id = batch.batch_id AND sheet IS NULL) AS price_rows,
       (SELECT count(sheet) FROM lines WHERE batch_id = batch.batch_id) AS detail_rows,
       batch_id IN (SELECT batch_id FROM stored_prices) AS exportable,
       (SELECT count(*) FROM stored_items ANTI JOIN stored_prices USING (batch_id, submission_id)
        WHERE batch_id = batch.batch_id) AS unpriced_items,
       (SELECT count(*) FROM lines ANTI JOIN stored_items USING (batch_id, submission_id)
        WHERE batch_id = batch.batch_id) AS orphan_rows
FROM (SELECT batch_id FROM stored_items UNION SELECT batch_id FROM lines) AS batch
