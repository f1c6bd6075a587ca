SELECT *, octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256,
       format(CASE file_role WHEN 'product_file' THEN 'bronze/raw/vendor={}/product/{}_product.xml'
                             WHEN 'pricing_file' THEN 'bronze/raw/vendor={}/pricing/{}_pricing.xlsx'
                             WHEN 'non_opticat_file' THEN 'bronze/raw/vendor={}/unified/{}_unified.xlsx'
                             ELSE 'silver/approved/vendor={}/pricing/{}_pricing.xlsx' END, vendor, time_text) AS object_path
FROM {{needed_files}}
QUALIFY count(file_bytes) OVER (PARTITION BY upload_id ORDER BY turn) = turn
