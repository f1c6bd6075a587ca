WITH manifests AS {{read_manifests}},
listed AS (SELECT object_path, unnest([azure_xml_blob, azure_pricing_blob, azure_unified_blob]) AS path FROM manifests)
SELECT 'unreadable_manifest' AS finding, object_path, '' AS related_path FROM manifests WHERE NOT readable
UNION
SELECT 'missing_file', object_path, path FROM listed
WHERE path IS NOT NULL AND path NOT IN (SELECT object_path FROM lake_objects)
UNION
SELECT 'no_manifest', object_path, '' FROM {{scan_objects}}
WHERE container = 'bronze' AND kind IN ('product', 'pricing', 'unified')
  AND object_path NOT IN (SELECT path FROM listed WHERE path IS NOT NULL)
UNION
SELECT 'no_marker', object_path, 'bronze/raw/notifymarker/' || folder_vendor || '_' || manifest_time || '.json' AS marker
FROM manifests
WHERE manifest_time IS NOT NULL AND marker NOT IN (SELECT object_path FROM lake_objects)
