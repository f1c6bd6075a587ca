SELECT manifest_path AS object_path, upload_id, vendor, time_text AS manifest_time,
       if(route = 'opticat', format('bronze/raw/vendor={}/product/{}_product.xml', vendor, time_text), NULL) AS azure_xml_blob,
       if(route = 'opticat', format('bronze/raw/vendor={}/pricing/{}_pricing.xlsx', vendor, time_text), NULL) AS azure_pricing_blob,
       if(route = 'opticat', NULL, format('bronze/raw/vendor={}/unified/{}_unified.xlsx', vendor, time_text)) AS azure_unified_blob,
       'browser_sas' AS assets_uploaded_via
FROM {{routed_uploads}} JOIN {{ingest_uploads}} USING (upload_id, route)
WHERE object_path IS NOT NULL
QUALIFY upload_id = max(upload_id) OVER (PARTITION BY object_path)
