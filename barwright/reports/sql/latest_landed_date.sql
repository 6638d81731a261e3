-- uses: raw_objects
SELECT bucket_name, count(object_key) AS raw_objects, count(date) AS dated_files,
       count(DISTINCT date) AS landed_dates, min(date) AS first_date, max(date) AS latest_date
FROM (SELECT DISTINCT bucket_name FROM store_objects) LEFT JOIN raw_objects USING (bucket_name)
GROUP BY ALL
