SELECT *, (sum(total_bytes) OVER (PARTITION BY container, vendor, kind ORDER BY storage_month))::BIGINT AS running_bytes
FROM (
    SELECT container, coalesce(vendor, '') AS vendor, coalesce(kind, '') AS kind,
           strftime(modified_at AT TIME ZONE 'UTC', '%Y-%m') AS storage_month, count(*) AS file_count,
           sum(size_bytes)::BIGINT AS total_bytes
    FROM {{scan_objects}} JOIN lake_objects USING (object_path) GROUP BY ALL)
