SELECT container, vendor, kind, sha256, count(*) AS copies, size_bytes, min(object_path) AS first_path,
       max(object_path) AS last_path, size_bytes * (count(*) - 1) AS reclaimable_bytes
FROM {{scan_objects}}
WHERE size_bytes > 0 AND vendor IS NOT NULL AND kind IS NOT NULL
GROUP BY container, vendor, kind, sha256, size_bytes
HAVING copies > 1
