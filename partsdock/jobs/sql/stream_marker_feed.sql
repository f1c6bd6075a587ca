SELECT vendor, submission_type, count(*) AS markers, sum(files)::BIGINT AS announced_files,
       min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at,
       last(object_path ORDER BY uploaded_at, object_path) AS latest_marker
FROM (
    SELECT object_path, document ->> 'vendor' AS vendor, document ->> 'submission_type' AS submission_type,
           document ->> 'uploaded_at' AS uploaded_at,
           coalesce(json_array_length(document, 'uploaded_files'), 0) + ((document ->> 'uploaded_file') IS NOT NULL)::INT AS files
    FROM {{lake_documents}}
    WHERE prefix(object_path, 'bronze/raw/notifymarker/')
      AND json_type(document, 'vendor') = 'VARCHAR' AND json_type(document, 'uploaded_at') = 'VARCHAR')
WHERE vendor <> '' AND uploaded_at <> '' AND submission_type IN ('vendor_submission', 'pricing_review')
GROUP BY ALL
