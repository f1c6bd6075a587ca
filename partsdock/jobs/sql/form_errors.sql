-- Every error of every form; rank orders the errors of one level.
SELECT submission_id, coalesce(level_no, 0) AS level_no, field_name, check_name,
       list_position(
           ['vendor_name', 'sku', 'unspsc_code', 'hazmat_flag', 'product_status', 'barcode_number', 'barcode_type',
            'quantity_uom', 'quantity_size', 'desc_value', 'level_type', 'level_pricing_method', 'level_currency',
            'level_moq_qty', 'level_moq_uom']
               || (SELECT list(column_name) FROM (DESCRIBE product_forms)),
           field_name) AS rank
FROM (
    {{check_item_fields}} UNION ALL BY NAME {{check_barcode}} UNION ALL BY NAME {{check_quantities}}
    UNION ALL BY NAME {{check_description_length}} UNION ALL BY NAME {{check_pricing_present}}
    UNION ALL BY NAME {{check_level_header}} UNION ALL BY NAME {{check_cost_methods}}
    UNION ALL BY NAME {{check_ehc}} UNION ALL BY NAME {{check_dated_offers}})
