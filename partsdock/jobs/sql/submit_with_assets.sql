SELECT upload_id, gate, if(gate IN ('exempt', 'passed'), outcome, 'held') AS outcome,
       if(gate = 'passed', keep_blob_paths, NULL) AS asset_blob_paths
FROM (
    SELECT DISTINCT upload_id, keep_blob_paths,
           CASE WHEN submission_type IS DISTINCT FROM 'vendor' THEN 'exempt' WHEN succeeded THEN 'passed'
                WHEN selection_id IN (SELECT selection_id FROM asset_selections) THEN 'assets_failed'
                ELSE 'no_assets' END AS gate
    FROM feed_uploads LEFT JOIN {{asset_keep_sets}} USING (selection_id))
JOIN {{ingest_uploads}} USING (upload_id)
