SELECT submission_id, pos, trim(coalesce(COLUMNS(* EXCLUDE (submission_id, pos)), ''), {{white_space}})
FROM (
    SELECT submission_id, (n - 1)::INT AS pos, vendor_name AS vendor, sku,
           coalesce(asset_change_type[n], '') AS change_type,
           coalesce(asset_media_type[n], '') AS media_type,
           coalesce(asset_filename[n], '') AS file_name,
           coalesce(asset_path[n], '') AS file_path
    FROM (SELECT *, generate_subscripts(asset_change_type, 1) AS n FROM product_forms)
    WHERE n <= len(COLUMNS('^asset_.*')))
WHERE media_type <> '' AND file_name <> ''
