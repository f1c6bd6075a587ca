SELECT upload_id, route,
       CASE WHEN reject_reason IS NOT NULL THEN 'rejected' WHEN complete THEN 'landed' ELSE 'failed' END AS outcome,
       reject_reason, coalesce(stored, 0)::INT AS files_landed, coalesce(bytes, 0)::BIGINT AS bytes_landed,
       CASE WHEN complete AND route <> 'pricing_review' THEN format('bronze/raw/vendor={}/logs/manifest-{}-{}.json',
           vendor, replace(trim(vendor, {{white_space}}), ' ', '_'), time_text) END AS manifest_path,
       CASE WHEN complete THEN format('bronze/raw/notifymarker/{}_{}.json', vendor, time_text) END AS marker_path
FROM {{routed_uploads}}
LEFT JOIN (SELECT upload_id, count(*) AS stored, sum(size_bytes) AS bytes FROM {{stored_files}} GROUP BY ALL) USING (upload_id)
