WITH selections AS (
    SELECT selection_id, vendor,
           CASE WHEN reject_reason IS NOT NULL THEN 'reject'
                WHEN selection_id < max(selection_id) OVER (PARTITION BY vendor, reject_reason) THEN 'superseded' END AS fate
    FROM {{screen_asset_selections}} JOIN (SELECT DISTINCT selection_id, vendor FROM asset_selections) USING (selection_id)),
steps AS (FROM {{file_steps}} WHERE selection_id IN (SELECT selection_id FROM selections WHERE fate IS NULL))
SELECT selection_id, vendor, plan_action, pos, blob_path FROM steps
UNION ALL
SELECT selection_id, vendor, fate, NULL, NULL FROM selections WHERE fate IS NOT NULL
UNION ALL
SELECT selection_id, vendor, 'delete', NULL, blob_path
FROM (
    SELECT selection_id, vendor FROM steps GROUP BY ALL
    HAVING bool_or(plan_action = 'upload') AND NOT bool_or(plan_action = 'failed'))
JOIN {{stored_archives}} USING (vendor) ANTI JOIN steps USING (blob_path)
