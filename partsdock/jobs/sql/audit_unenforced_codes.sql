SELECT field_name, code AS bad_value, count(*) AS entries, count(DISTINCT submission_id) AS forms,
       count(DISTINCT nullif(trim(vendor_name, {{white_space}}), '')) AS vendor_count
FROM (
    SELECT submission_id, vendor_name, field_name, trim(unnest(entries), {{white_space}}) AS code,
           CASE WHEN suffix(field_name, 'change_type') THEN 'change_type'
                WHEN field_name = 'pack_uom' THEN 'package_uom'
                WHEN field_name = 'pack_weight_uom' THEN 'weight_uom'
                WHEN field_name = 'pack_dim_uom' THEN 'dimension_uom'
                WHEN field_name = 'asset_media_type' THEN 'media_type' END AS list_name
    FROM {{form_lists}} WHERE list_name IS NOT NULL)
ANTI JOIN code_lists USING (list_name, code)
WHERE code <> ''
GROUP BY ALL
