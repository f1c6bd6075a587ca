SELECT submission_id, 'barcode_number' AS field_name,
       CASE WHEN NOT regexp_full_match(barcode_number, '[0-9]+') THEN 'not_digits'
            WHEN barcode_type = 'UPC' AND length(barcode_number) <> 12 THEN 'upc_length'
            WHEN barcode_type = 'EAN' AND length(barcode_number) <> 14 THEN 'ean_length'
            WHEN barcode_type = '' AND length(barcode_number) NOT IN (12, 14) THEN 'untyped_length' END AS check_name,
       barcode_number AS bad_value
FROM {{item_master}}
WHERE barcode_number <> '' AND check_name IS NOT NULL
