SELECT DISTINCT upload_id, vendor, feed_type,
       CASE WHEN feed_type IS NULL THEN 'unknown_vendor' WHEN submission_type = 'pricing_review' THEN 'review'
            WHEN vendor_type = feed_type THEN 'agrees' ELSE 'differs' END AS finding
FROM feed_uploads LEFT JOIN vendor_registry USING (vendor)
