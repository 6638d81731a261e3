-- uses: raw_objects
SELECT b.bucket_name, refreshed_at, count(date) AS pending_files, min(date) AS oldest_pending,
       CASE WHEN refreshed_at IS NULL THEN 'never_refreshed' WHEN count(date) > 0 THEN 'behind'
            ELSE 'current' END AS status
FROM (
    SELECT bucket_name, max(modified_at) FILTER (starts_with(object_key, 'b3_daily/refined/')) AS refreshed_at
    FROM store_objects
    GROUP BY ALL
) AS b
LEFT JOIN raw_objects AS r
    ON r.bucket_name = b.bucket_name AND is_day_file AND coalesce(modified_at > refreshed_at, true)
GROUP BY b.bucket_name, refreshed_at
