WITH replaced AS (
    SELECT DISTINCT vendor, sku, sheet, pos, cells
    FROM stored_details
    WHERE sheet IN ('Part_Interchange', 'Packages', 'Digital_Assets')
    QUALIFY submission_id = max(submission_id) OVER (PARTITION BY vendor, sku, sheet) AND cells[1] IS DISTINCT FROM 'D'
), held AS (
    SELECT vendor, sku, sheet, 0 AS pos, entry_name AS label, entry_value AS content FROM {{apply_detail_changes}}
    UNION ALL
    SELECT vendor, sku, sheet, pos, cells[2], coalesce(cells[3], '') FROM replaced
    UNION ALL
    SELECT vendor, sku, 'Pricing', pos, NULL, NULL FROM {{apply_price_changes}}
)
SELECT vendor, sku, submission_id, coalesce(product_status, '') AS product_status,
       min(content) FILTER (sheet = 'Descriptions' AND label = 'DES') AS title,
       arg_min(content, pos) FILTER (sheet = 'Digital_Assets' AND label = 'MainImage') AS main_image,
       count(*) FILTER (sheet = 'Descriptions') AS descriptions,
       count(*) FILTER (sheet = 'Extended_Info') AS extended_info,
       count(*) FILTER (sheet = 'Attributes') AS attributes,
       count(*) FILTER (sheet = 'Part_Interchange') AS part_interchange,
       count(*) FILTER (sheet = 'Packages') AS packages,
       count(*) FILTER (sheet = 'Digital_Assets') AS digital_assets,
       count(*) FILTER (sheet = 'Pricing') AS prices
FROM {{current_items}} LEFT JOIN held USING (vendor, sku)
GROUP BY ALL
