SELECT vendor, sku, gtin,
       ((1000 - list_sum(list_transform(range(1, 14), lambda n: try_cast(gtin[n] AS INT) * (1 + n % 2 * 2)))) % 10)::INT
           AS check_digit
FROM (SELECT *, lpad(barcode_number, 14, '0') AS gtin FROM {{current_items}})
WHERE regexp_full_match(barcode_number, '[0-9]{12}([0-9]{2})?') AND try_cast(gtin[14] AS INT) <> check_digit
