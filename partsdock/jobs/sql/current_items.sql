SELECT * FROM stored_items QUALIFY submission_id = max(submission_id) OVER (PARTITION BY vendor, sku)
