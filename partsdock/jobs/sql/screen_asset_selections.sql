SELECT selection_id, count(pos)::INT AS file_count, max(size_bytes) AS largest_bytes,
       min(pos) FILTER (size_bytes > 2126008811) AS oversized_pos,
       first(filename ORDER BY pos) FILTER (size_bytes > 2126008811) AS oversized_name,
       CASE WHEN file_count = 0 THEN 'no_files' WHEN oversized_pos IS NOT NULL THEN 'too_large'
            WHEN coalesce(max(vendor), '') = '' THEN 'no_vendor' WHEN NOT bool_and(usable) THEN 'unsafe_vendor'
       END AS reject_reason
FROM (SELECT DISTINCT selection_id FROM asset_selections) LEFT JOIN {{chosen_files}} USING (selection_id)
GROUP BY selection_id
