SELECT selection_id, vendor, coalesce(string_agg(blob_path, '|' ORDER BY pos), '') AS keep_blob_paths,
       count(blob_path) = count(*) AS succeeded, succeeded AND bool_or(plan_action = 'upload') AS cleans_up
FROM {{file_steps}}
GROUP BY selection_id, vendor
