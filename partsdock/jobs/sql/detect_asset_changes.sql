SELECT selection_id, pos, sha256(file_bytes) AS new_hash, assets_hash AS last_hash,
       coalesce(new_hash = last_hash, false) AS unchanged
FROM {{chosen_files}} LEFT JOIN {{latest_manifest}} USING (vendor)
