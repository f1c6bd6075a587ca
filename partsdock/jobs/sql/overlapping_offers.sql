WITH offers AS (FROM {{price_rows}} WHERE pricing_change_type <> 'D' AND first_day <= last_day)
SELECT one.submission_id, one.pos, other.submission_id AS other_submission_id, other.pos AS other_pos, vendor, sku,
       greatest(one.first_day, other.first_day) AS overlap_start,
       (least(one.last_day, other.last_day) - overlap_start + 1)::INT AS overlap_days
FROM offers AS one JOIN offers AS other USING (vendor, sku, pricing_method, pricing_type, currency)
WHERE (one.submission_id, one.pos) < (other.submission_id, other.pos) AND overlap_days > 0
