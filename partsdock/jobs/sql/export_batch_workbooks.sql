WITH batches AS (
    SELECT batch_id, strftime(max(stored_at) AT TIME ZONE 'UTC', 'single_products_batch_%Y-%m-%d_%H-%M-%S.xlsx') AS name
    FROM (FROM stored_items UNION ALL BY NAME FROM stored_prices UNION ALL BY NAME FROM stored_details)
    GROUP BY batch_id),
bodies AS (
    SELECT batch_id, sheet, count(*) AS size,
           string_agg(chr(30) || list_aggregate(cells, 'string_agg', chr(31)), '' ORDER BY submission_id, pos) AS body
    FROM {{stored_sheet_rows}} GROUP BY ALL),
sheets AS (
    SELECT *, CASE WHEN count(size) FILTER (sheet = 'Pricing') OVER batch = 0 THEN 'no_prices'
                   WHEN max(size) OVER batch > 1048575 THEN 'too_large' ELSE 'written' END AS status
    FROM (SELECT *, unnest((SELECT list(sheet) FROM {{sheet_headings}})) AS sheet FROM batches)
    JOIN {{sheet_headings}} USING (sheet) LEFT JOIN bodies USING (batch_id, sheet)
    WINDOW batch AS (PARTITION BY batch_id))
SELECT batch_id, sheet, status, if(status = 'written', name, NULL) AS file_name, coalesce(size, 0) AS data_rows,
       if(status = 'written', sha256(concat(list_aggregate(headings, 'string_agg', chr(31)), body)), NULL) AS digest
FROM sheets
