WITH pushes AS (
    SELECT vendor, selection_id,
           CASE WHEN new_hash IS NULL THEN 'failed' WHEN unchanged THEN 'unchanged' ELSE 'uploaded' END AS outcome
    FROM {{chosen_files}} JOIN {{detect_asset_changes}} USING (selection_id, pos)
    WHERE usable AND pos = 0
    QUALIFY selection_id = max(selection_id) OVER (PARTITION BY vendor)),
paths AS (
    SELECT vendor, object_path, 'uploaded' AS outcome FROM {{stored_archives}}
    UNION SELECT vendor, 'bronze/raw/vendor=' || vendor || '/assets/assets.zip', 'uploaded' FROM pushes)
SELECT vendor, selection_id, outcome, max(object_path) AS kept_path, count(*) - 1 AS deleted_files
FROM pushes LEFT JOIN paths USING (vendor, outcome)
GROUP BY ALL
