SELECT run.run_id, bucket_name, run.started_at, count(*) AS other_runs
FROM refresh_runs AS run JOIN refresh_runs AS other USING (bucket_name)
WHERE coalesce(run.ended_at > run.started_at, true)
  AND (other.started_at, other.run_id) < (run.started_at, run.run_id)
  AND coalesce(other.ended_at > run.started_at, true)
GROUP BY ALL
