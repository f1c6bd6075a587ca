WITH names AS (
    SELECT column_name, suffix(column_type, '[]') AS is_list, row_number() OVER () AS place,
           column_name || if(is_list, '[]', '') AS field_name
    FROM (DESCRIBE product_forms) WHERE prefix(column_type, 'VARCHAR')),
posts AS (SELECT * FROM (SELECT DISTINCT * FROM form_fields) LEFT JOIN names USING (field_name)),
fields AS (
    SELECT submission_id, column_name, is_list, place, list(coalesce(field_value, '') ORDER BY pos) AS entries
    FROM posts GROUP BY ALL)
SELECT submission_id,
       (SELECT arg_min(batch_id, pos) FROM posts WHERE submission_id = fields.submission_id) AS batch_id,
       (SELECT arg_min(submitted_at, pos) FROM posts WHERE submission_id = fields.submission_id) AS submitted_at,
       coalesce(max(entries[1]) FILTER (column_name = 'vendor_name'), '') AS vendor_name,
       coalesce(max(entries[1]) FILTER (column_name = 'sku'), '') AS sku,
       coalesce(max(entries[1]) FILTER (column_name = 'unspsc_code'), '') AS unspsc_code,
       coalesce(max(entries[1]) FILTER (column_name = 'hazmat_flag'), '') AS hazmat_flag,
       coalesce(max(entries[1]) FILTER (column_name = 'product_status'), '') AS product_status,
       coalesce(max(entries[1]) FILTER (column_name = 'barcode_type'), '') AS barcode_type,
       coalesce(max(entries[1]) FILTER (column_name = 'barcode_number'), '') AS barcode_number,
       coalesce(max(entries[1]) FILTER (column_name = 'quantity_uom'), '') AS quantity_uom,
       coalesce(max(entries[1]) FILTER (column_name = 'quantity_size'), '') AS quantity_size,
       coalesce(max(entries[1]) FILTER (column_name = 'vmrs_code'), '') AS vmrs_code,
       coalesce(sum(len(entries)) FILTER (is_list), 0)::BIGINT AS list_entries,
       coalesce(sum(len(entries)) FILTER (column_name IS NULL), 0)::BIGINT AS unknown_fields,
       coalesce(string_agg(column_name || '=' || list_aggregate(entries, 'string_agg', '|'), ';' ORDER BY place)
                FILTER (is_list), '') AS lists_text
FROM fields
GROUP BY submission_id
