SELECT selection_id, pos,
       CASE coalesce(lower(file_hash), '') WHEN '' THEN 'missing' WHEN sha256(file_bytes) THEN 'upper_case'
            ELSE 'other_content' END AS finding,
       existing_blob_path AS wrongly_reused
FROM {{chosen_files}} JOIN {{match_existing_assets}} USING (selection_id, pos)
WHERE file_bytes IS NOT NULL AND file_hash IS DISTINCT FROM sha256(file_bytes)
