SELECT selection_id, pos, file.vendor, filename, count(*) AS stored_versions,
       max(blob_path) AS previous_blob_path, arg_max(sha256, blob_path) AS previous_hash
FROM {{chosen_files}} AS file
JOIN {{stored_archives}} AS archive ON archive.vendor = file.vendor AND suffix(object_path, filename)
WHERE usable AND filename <> ''
GROUP BY ALL
HAVING NOT bool_or(sha256 IS NOT DISTINCT FROM file_hash)
