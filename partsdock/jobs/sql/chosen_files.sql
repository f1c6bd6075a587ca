SELECT DISTINCT selection_id, vendor, received_at, (generate_subscripts(files, 1) - 1)::INT AS pos,
       unnest(files, recursive := true),
       coalesce(vendor NOT IN ('', '..') AND NOT contains(vendor, '/') AND NOT contains(vendor, '\'), false) AS usable
FROM asset_selections
