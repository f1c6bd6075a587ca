SELECT object_path, parts[1] AS container,
       CASE WHEN len(parts) >= 4 AND parts[2] IN ('raw', 'approved') AND prefix(parts[3], 'vendor=') THEN parts[3][8:] END AS vendor,
       CASE WHEN vendor IS NOT NULL AND len(parts) >= 5 THEN parts[4]
            WHEN prefix(object_path, 'bronze/raw/notifymarker/') THEN 'notifymarker' END AS kind,
       parts[-1] AS file_name, octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256
FROM (SELECT *, string_split(object_path, '/') AS parts FROM lake_objects)
