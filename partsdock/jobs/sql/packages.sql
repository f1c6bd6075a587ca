SELECT submission_id, pos, trim(coalesce(COLUMNS(* EXCLUDE (submission_id, pos)), ''), {{white_space}})
FROM (
    SELECT submission_id, (n - 1)::INT AS pos, vendor_name AS vendor, sku,
           coalesce(pack_change_type[n], '') AS change_type,
           coalesce(pack_uom[n], '') AS package_uom,
           coalesce(pack_qty_each[n], '') AS qty_each,
           coalesce(pack_weight_uom[n], '') AS weight_uom,
           coalesce(pack_weight[n], '') AS weight,
           coalesce(pack_dim_uom[n], '') AS dimension_uom,
           coalesce(pack_merch_length[n], '') AS merch_length,
           coalesce(pack_merch_width[n], '') AS merch_width,
           coalesce(pack_merch_height[n], '') AS merch_height,
           coalesce(pack_ship_length[n], '') AS ship_length,
           coalesce(pack_ship_width[n], '') AS ship_width,
           coalesce(pack_ship_height[n], '') AS ship_height
    FROM (SELECT *, generate_subscripts(pack_change_type, 1) AS n FROM product_forms)
    WHERE n <= len(COLUMNS('^pack_.*')))
WHERE concat(*COLUMNS(* EXCLUDE (submission_id, pos, vendor, sku))) <> ''
