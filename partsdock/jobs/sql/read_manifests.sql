SELECT object_path, objects.vendor AS folder_vendor, document IS NOT NULL AS readable,
       document ->> 'vendor' AS vendor, document ->> 'timestamp' AS manifest_time,
       document ->> 'azure_xml_blob' AS azure_xml_blob, document ->> 'azure_pricing_blob' AS azure_pricing_blob,
       document ->> 'azure_unified_blob' AS azure_unified_blob, document ->> 'azure_assets_blob' AS azure_assets_blob,
       document ->> 'assets_hash' AS assets_hash, document ->> 'assets_uploaded_via' AS assets_uploaded_via
FROM {{scan_objects}} AS objects JOIN {{lake_documents}} USING (object_path)
WHERE prefix(object_path, 'bronze/raw/') AND kind = 'logs'
