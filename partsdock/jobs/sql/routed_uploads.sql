-- Every upload once, with the first entry of each role that its route needs.
SELECT *, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d_%H-%M-%S') AS time_text,
       CASE WHEN route IS NULL THEN 'unknown_type'
            WHEN coalesce(vendor, '') = '' THEN 'no_vendor'
            WHEN vendor = '..' OR contains(vendor, '/') OR contains(vendor, '\') THEN 'unsafe_vendor'
            WHEN len(list_filter(needed, lambda file: file.filename <> '')) < len(needed) THEN 'missing_file'
       END AS reject_reason,
       reject_reason IS NULL AND len(list_filter(needed, lambda file: file.file_bytes IS NULL)) = 0 AS complete
FROM (
    SELECT *, list_transform(
        CASE route WHEN 'pricing_review' THEN ['approved_pricing_file'] WHEN 'opticat' THEN ['product_file', 'pricing_file']
                   WHEN 'non-opticat' THEN ['non_opticat_file'] END,
        lambda role: list_filter(files, lambda file: file.file_role = role)[1]) AS needed
    FROM (
        SELECT DISTINCT *, CASE WHEN submission_type = 'pricing_review' THEN submission_type
                                WHEN vendor_type IN ('opticat', 'non-opticat') THEN vendor_type END AS route
        FROM feed_uploads))
