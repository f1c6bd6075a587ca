SELECT object_path, upload_id, count(*) OVER (PARTITION BY object_path) AS writers, size_bytes, sha256
FROM {{stored_files}}
WHERE route <> 'pricing_review'
QUALIFY upload_id = max(upload_id) OVER (PARTITION BY object_path)
