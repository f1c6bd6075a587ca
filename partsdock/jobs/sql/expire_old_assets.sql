SELECT object_path, vendor, max(object_path) OVER (PARTITION BY vendor) AS kept_path, size_bytes
FROM {{stored_archives}}
QUALIFY object_path <> kept_path
