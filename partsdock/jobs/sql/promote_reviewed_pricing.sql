SELECT object_path, upload_id, vendor, filename, size_bytes, sha256,
       format('bronze/raw/notifymarker/{}_{}.json', vendor, time_text) AS marker_path
FROM {{stored_files}}
WHERE route = 'pricing_review'
QUALIFY upload_id = max(upload_id) OVER (PARTITION BY object_path)
