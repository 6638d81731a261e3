-- uses: raw_objects
SELECT bucket_name, date, count(*) AS misplaced, min(object_key) AS first_key,
       NOT EXISTS (FROM raw_objects AS r
                   WHERE is_day_file AND r.bucket_name = o.bucket_name AND r.date = o.date) AS fills_hole
FROM (
    SELECT *, regexp_extract(object_key, 'b3_([0-9]{8})\.parquet$', 1) AS digits,
           try_strptime(digits, '%Y%m%d')::DATE AS date
    FROM store_objects
) AS o
WHERE date >= DATE '0001-01-01' AND object_key <> 'b3_daily/raw/b3_' || digits || '.parquet'
GROUP BY bucket_name, date
