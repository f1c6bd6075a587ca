SELECT selection_id, pos, found IS NOT NULL AS skip_upload, found AS existing_blob_path,
       CASE WHEN found IS NULL AND usable AND filename <> '' AND NOT contains(filename, '/') AND NOT contains(filename, '\')
            THEN 'raw/vendor=' || vendor || strftime(received_at AT TIME ZONE 'UTC', '/assets/%Y%m%d_%H%M%S_') || filename
       END AS new_blob_path
FROM (
    SELECT *, (SELECT min(blob_path) FROM {{stored_archives}}
               WHERE vendor = file.vendor AND sha256 = file_hash AND suffix(object_path, filename) AND usable AND filename <> ''
           ) AS found
    FROM {{chosen_files}} AS file)
