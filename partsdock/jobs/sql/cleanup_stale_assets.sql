SELECT object_path, vendor, size_bytes, request_id, coalesce(list_count(keep_blob_paths), 0) = 0 AS keeps_nothing
FROM {{stored_archives}} JOIN cleanup_requests USING (vendor)
WHERE vendor <> '' AND NOT coalesce(list_contains(keep_blob_paths, blob_path), false)
QUALIFY row_number() OVER (PARTITION BY object_path ORDER BY request_id) = 1
