WITH plan AS MATERIALIZED {{sync_assets}}
SELECT 'bronze/' || blob_path AS object_path, vendor, 'uploaded' AS origin, octet_length(file_bytes) AS size_bytes,
       sha256(file_bytes) AS sha256
FROM plan JOIN {{chosen_files}} USING (selection_id, vendor, pos)
WHERE plan_action = 'upload'
QUALIFY pos = max(pos) OVER (PARTITION BY blob_path)
UNION ALL
SELECT object_path, vendor,
       if(blob_path IN (SELECT blob_path FROM plan WHERE plan_action = 'reuse'), 'reused', 'untouched'), size_bytes, sha256
FROM {{stored_archives}}
WHERE blob_path NOT IN (SELECT blob_path FROM plan WHERE plan_action IN ('upload', 'delete'))
