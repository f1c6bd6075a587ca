WITH taken AS (
    SELECT *, coalesce(azure_xml_blob, azure_pricing_blob, azure_unified_blob) IS NOT NULL
              AND (azure_xml_blob IS NULL OR azure_xml_blob IN (SELECT object_path FROM lake_objects))
              AND (azure_pricing_blob IS NULL OR azure_pricing_blob IN (SELECT object_path FROM lake_objects))
              AND (azure_unified_blob IS NULL OR azure_unified_blob IN (SELECT object_path FROM lake_objects)) AS complete
    FROM {{read_manifests}}
    WHERE regexp_full_match(manifest_time, '\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d') AND manifest_time <= '2024-09-01_00-00-00')
SELECT folder_vendor AS vendor, object_path AS manifest_path, manifest_time, azure_xml_blob, azure_pricing_blob,
       azure_unified_blob,
       (SELECT count(*) FROM taken
        WHERE NOT complete AND folder_vendor = chosen.folder_vendor AND manifest_time > chosen.manifest_time) AS skipped_newer
FROM taken AS chosen
WHERE complete
QUALIFY row_number() OVER (PARTITION BY folder_vendor ORDER BY manifest_time DESC, object_path DESC) = 1
