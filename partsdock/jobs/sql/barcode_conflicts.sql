SELECT vendor, sku, lpad(barcode_number, 14, '0') AS gtin, count(*) OVER (PARTITION BY gtin) AS product_count,
       count(DISTINCT vendor) OVER (PARTITION BY gtin) AS vendor_count
FROM {{current_items}}
WHERE regexp_full_match(barcode_number, '[0-9]{12}([0-9]{2})?')
QUALIFY product_count > 1
