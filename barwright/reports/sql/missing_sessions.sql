-- uses: raw_objects
WITH files AS (SELECT bucket_name, date FROM raw_objects WHERE is_day_file),
days AS (
    SELECT bucket_name, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM files GROUP BY bucket_name
)
SELECT bucket_name, date,
       (SELECT count(*) FROM files f WHERE f.date = d.date) AS buckets_with_file,
       EXISTS (SELECT 1 FROM store_objects o
               WHERE o.bucket_name = d.bucket_name
                 AND starts_with(o.object_key, strftime(d.date, 'b3_daily/raw/b3_%Y%m%d.parquet'))) AS has_leftover
FROM days d ANTI JOIN files USING (bucket_name, date)
WHERE isodow(date) <= 5
