SELECT * FROM (
    SELECT submission_id, field_name,
           CASE WHEN bad_value = '' THEN CASE WHEN field_name IN ('vendor_name', 'sku') THEN 'required' END
                WHEN field_name = 'sku' THEN NULL
                WHEN field_name = 'unspsc_code' THEN CASE WHEN NOT regexp_full_match(bad_value, '[0-9]{8}') THEN 'format' END
                WHEN field_name = 'vendor_name' THEN
                    CASE WHEN bad_value NOT IN (SELECT vendor FROM vendor_registry) THEN 'not_listed' END
                WHEN bad_value NOT IN (SELECT code FROM code_lists WHERE list_name = field_name) THEN 'not_listed'
           END AS check_name,
           bad_value
    FROM (
        UNPIVOT (SELECT *, vendor AS vendor_name, unspsc AS unspsc_code FROM {{item_master}})
        ON vendor_name, sku, unspsc_code, hazmat_flag, product_status, barcode_type, quantity_uom
        INTO NAME field_name VALUE bad_value))
WHERE check_name IS NOT NULL
