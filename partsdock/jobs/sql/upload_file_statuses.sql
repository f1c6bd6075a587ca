WITH intended AS (
    SELECT upload_id, turn AS step, filename,
           format(CASE file_role WHEN 'product_file' THEN 'bronze/raw/vendor={}/product/{}_product.xml'
                                 WHEN 'pricing_file' THEN 'bronze/raw/vendor={}/pricing/{}_pricing.xlsx'
                                 WHEN 'non_opticat_file' THEN 'bronze/raw/vendor={}/unified/{}_unified.xlsx'
                                 ELSE 'silver/approved/vendor={}/pricing/{}_pricing.xlsx' END, vendor, time_text) AS object_path
    FROM {{needed_files}}
    UNION ALL
    SELECT upload_id, len(needed) + 1, NULL, format('bronze/raw/vendor={}/logs/manifest-{}-{}.json',
           vendor, replace(trim(vendor, {{white_space}}), ' ', '_'), time_text)
    FROM {{routed_uploads}} WHERE reject_reason IS NULL AND route <> 'pricing_review'
    UNION ALL
    SELECT upload_id, len(needed) + if(route = 'pricing_review', 1, 2), NULL,
           format('bronze/raw/notifymarker/{}_{}.json', vendor, time_text)
    FROM {{routed_uploads}} WHERE reject_reason IS NULL)
SELECT upload_id, step::INT AS step, object_path,
       CASE WHEN step > files_landed + 1 AND outcome = 'failed' THEN 'skipped'
            WHEN step > files_landed AND outcome = 'failed' THEN 'failed'
            WHEN upload_id < max(upload_id) FILTER (step <= files_landed OR outcome = 'landed') OVER (PARTITION BY object_path)
            THEN 'overwritten' ELSE 'stored' END AS status,
       CASE WHEN step = files_landed + 1 AND outcome = 'failed' THEN 'The transfer of ' || filename || ' failed.' END AS failure
FROM intended JOIN {{ingest_uploads}} USING (upload_id)
