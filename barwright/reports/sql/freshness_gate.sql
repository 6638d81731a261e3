WITH calls AS (
    SELECT DISTINCT firing_id, bucket_name, fired_at,
           fired_at::DATE - CASE isodow(fired_at) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS expected_date,
           strftime(expected_date, 'b3_daily/raw/b3_%Y%m%d.parquet') AS expected_key
    FROM schedule_firings
    WHERE job_name = 'refresh'
), checked AS (
    SELECT *,
           EXISTS (SELECT 1 FROM store_objects o
                   WHERE o.bucket_name = c.bucket_name AND left(o.object_key, 32) = c.expected_key
                     AND o.modified_at <= c.fired_at) AS present,
           EXISTS (SELECT 1 FROM refresh_runs r
                   WHERE r.bucket_name = c.bucket_name AND r.started_at <= c.fired_at
                     AND (r.ended_at IS NULL OR r.ended_at > c.fired_at)) AS busy
    FROM calls c
)
SELECT firing_id, bucket_name, expected_date, expected_key, present,
       CASE WHEN NOT present THEN 'skipped_missing' WHEN busy THEN 'skipped_running' ELSE 'started' END AS decision
FROM checked
