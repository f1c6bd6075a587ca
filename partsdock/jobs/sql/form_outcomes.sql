WITH locked AS (
    SELECT *, min(submission_id) FILTER (ok) OVER batch AS opener, arg_min(vendor, submission_id) FILTER (ok) OVER batch AS owner
    FROM {{judged_forms}} WINDOW batch AS (PARTITION BY batch_id)),
claimed AS (
    SELECT *, min(submission_id) FILTER (ok AND vendor = owner) OVER (PARTITION BY batch_id, sku) AS holder FROM locked)
SELECT * EXCLUDE (opener, owner, holder),
       CASE WHEN NOT ok THEN 'invalid' WHEN vendor <> owner THEN 'vendor_mismatch'
            WHEN holder <> submission_id THEN 'duplicate_sku' ELSE 'accepted' END AS outcome,
       CASE outcome WHEN 'vendor_mismatch' THEN opener WHEN 'duplicate_sku' THEN holder END AS blocked_by
FROM claimed
