SELECT format('bronze/raw/notifymarker/{}_{}.json', vendor, time_text) AS object_path, upload_id,
       if(is_feed, 'vendor_submission', 'pricing_review') AS submission_type, vendor,
       strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS uploaded_at,
       if(is_feed, route, NULL) AS vendor_type,
       if(is_feed, concat_ws('|', needed[1].filename, needed[2].filename), NULL) AS uploaded_files,
       if(is_feed, 'raw/vendor=' || vendor, NULL) AS raw_vendor_path,
       if(is_feed, 'Data team to run vendor ingestion pipeline', NULL) AS next_step,
       if(is_feed, NULL, needed[1].filename) AS uploaded_file,
       if(is_feed, NULL, 'silver/approved/vendor=' || vendor || '/pricing') AS reviewed_pricing_path,
       if(is_feed, NULL, 'Run pricing pipeline') AS action_required
FROM (SELECT *, route <> 'pricing_review' AS is_feed FROM {{routed_uploads}} WHERE complete)
QUALIFY upload_id = max(upload_id) OVER (PARTITION BY object_path)
