-- uses: raw_objects
WITH calls AS (
    SELECT firing_id, f.bucket_name, fired_at::DATE - 1 AS end_date, max(o.date) AS latest_date
    FROM schedule_firings f
    LEFT JOIN raw_objects o ON o.bucket_name = f.bucket_name AND o.modified_at <= f.fired_at
    WHERE job_name = 'ingest'
    GROUP BY ALL
)
SELECT firing_id, bucket_name, latest_date,
       CASE WHEN latest_date IS NULL THEN 'bootstrap'
            WHEN latest_date >= end_date THEN 'up_to_date'
            WHEN latest_date + 1 < end_date - 30 THEN 'capped'
            ELSE 'incremental' END AS status,
       CASE status WHEN 'up_to_date' THEN NULL WHEN 'incremental' THEN latest_date + 1
                   ELSE end_date - 5 END AS start_date,
       end_date,
       if(status = 'capped', start_date - latest_date - 1, 0)::INT AS days_skipped
FROM calls
