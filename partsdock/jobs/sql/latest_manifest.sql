SELECT folder_vendor AS vendor, object_path, count(*) OVER (PARTITION BY folder_vendor) AS manifest_count, readable,
       manifest_time, assets_hash
FROM {{read_manifests}}
QUALIFY object_path = max(object_path) OVER (PARTITION BY folder_vendor)
