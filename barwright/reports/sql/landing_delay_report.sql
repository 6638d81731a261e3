-- uses: raw_objects
SELECT bucket_name, date_trunc('month', date)::DATE AS month, count(*) AS files,
       count(*) FILTER (delay >= 24) AS late_files, count(*) FILTER (size_bytes = 0) AS empty_files,
       median(delay) AS median_delay_hours, max(delay) AS max_delay_hours
FROM (SELECT *, (epoch_us(modified_at) - epoch_us(date + 1)) / 1e6 / 3600 AS delay FROM raw_objects WHERE is_day_file)
GROUP BY ALL
