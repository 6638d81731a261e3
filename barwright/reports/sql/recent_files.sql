-- uses: raw_objects
SELECT bucket_name, (row_number() OVER (PARTITION BY bucket_name ORDER BY object_key DESC))::INT AS position,
       object_key, date, count(*) OVER (PARTITION BY bucket_name) AS files_found
FROM raw_objects
WHERE ends_with(object_key, '.parquet')
QUALIFY position <= 60
