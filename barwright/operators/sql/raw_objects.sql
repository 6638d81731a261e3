-- Objects under the raw prefix, with the date in which their key ends.
SELECT *,
       nullif(greatest(
           try_strptime(regexp_extract(object_key, 'b3_([0-9]{8})\.parquet$', 1), '%Y%m%d')::DATE,
           DATE '0001-01-01'), DATE '0001-01-01') AS date,
       date IS NOT NULL AND regexp_full_match(object_key, 'b3_daily/raw/b3_[0-9]{8}\.parquet') AS is_day_file
FROM store_objects
WHERE starts_with(object_key, 'b3_daily/raw/')
