-- What would happen to each file of an acceptable selection, up to its first failure.
SELECT selection_id, vendor, pos, file_bytes,
       CASE WHEN skip_upload THEN 'reuse' WHEN new_blob_path IS NOT NULL AND file_bytes IS NOT NULL THEN 'upload'
            ELSE 'failed' END AS plan_action,
       CASE plan_action WHEN 'reuse' THEN existing_blob_path WHEN 'upload' THEN new_blob_path END AS blob_path
FROM {{chosen_files}} JOIN {{match_existing_assets}} USING (selection_id, pos)
JOIN {{screen_asset_selections}} USING (selection_id)
WHERE reject_reason IS NULL
QUALIFY count(blob_path) OVER (PARTITION BY selection_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = pos
