SELECT DISTINCT upload_id, selection_id,
       (floor(epoch(upload.received_at)) - floor(epoch(selection.received_at)))::BIGINT AS wait_seconds,
       CASE WHEN wait_seconds IS NULL THEN 'no_selection'
            WHEN coalesce(upload.vendor, '') <> coalesce(selection.vendor, '') THEN 'other_vendor'
            WHEN wait_seconds < 0 THEN 'too_early' WHEN wait_seconds > 3600 THEN 'stale' ELSE 'paired' END AS status
FROM feed_uploads AS upload LEFT JOIN asset_selections AS selection USING (selection_id)
WHERE submission_type = 'vendor'
