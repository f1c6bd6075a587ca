WITH files AS (
    SELECT object_path, vendor, container = 'silver' AS is_review, try_strptime(file_name[:19], '%Y-%m-%d_%H-%M-%S') AS time
    FROM {{scan_objects}}
    WHERE object_path = CASE WHEN container = 'silver' AND kind = 'pricing' THEN 'silver/approved'
                             WHEN kind IN ('pricing', 'unified') THEN 'bronze/raw' END
        || '/vendor=' || vendor || '/' || kind || strftime(time, '/%Y-%m-%d_%H-%M-%S_') || kind || '.xlsx')
SELECT feed.object_path, feed.vendor, review.object_path AS review_path,
       date_diff('second', feed.time, review.time) AS lag_seconds,
       CASE WHEN review.time IS NOT NULL THEN 'reviewed'
            WHEN feed.time = max(feed.time) OVER (PARTITION BY feed.vendor) THEN 'waiting' ELSE 'superseded' END AS status
FROM (FROM files WHERE NOT is_review) AS feed
ASOF LEFT JOIN (FROM files WHERE is_review) AS review ON feed.vendor = review.vendor AND feed.time <= review.time
