SELECT upload_id, vendor, route, time_text, generate_subscripts(needed, 1) AS turn, unnest(needed, recursive := true)
FROM {{routed_uploads}}
WHERE reject_reason IS NULL
