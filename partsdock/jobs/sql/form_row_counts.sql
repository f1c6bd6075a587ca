SELECT submission_id, count(*) FILTER (pricing_method IS NULL) AS detail_rows, count(pricing_method) AS price_rows
FROM (
    {{descriptions}} UNION ALL BY NAME {{extended_info}} UNION ALL BY NAME {{attributes}}
    UNION ALL BY NAME {{part_interchange}} UNION ALL BY NAME {{packages}} UNION ALL BY NAME {{digital_assets}}
    UNION ALL BY NAME {{pricing_table}})
GROUP BY submission_id
