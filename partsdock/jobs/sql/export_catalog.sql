SELECT unnest(['parquet', 'csv']) AS file_format, *
FROM (
    SELECT sheet, batch_id, count(*) AS data_rows,
           sum(len(list_filter(cells, lambda cell: cell <> '')))::BIGINT AS filled_cells,
           sum(list_sum(list_transform(cells, lambda cell: length(cell))))::BIGINT AS total_length
    FROM {{stored_sheet_rows}} GROUP BY ALL)
