-- uses: dated_rows
WITH firings (fired_at, expected) AS (
    VALUES (TIMESTAMP '2025-02-24 09:00:00', DATE '2025-02-21'),
           (TIMESTAMP '2025-02-26 09:00:00', DATE '2025-02-25'),
           (TIMESTAMP '2025-03-02 09:00:00', DATE '2025-02-28')
), seen AS (
    SELECT * FROM firings JOIN dated_rows ON landed_at <= fired_at WHERE date IS NOT NULL
), refreshes AS (
    SELECT fired_at,
           (SELECT max(s.fired_at) FROM seen s WHERE s.date = s.expected AND s.fired_at <= f.fired_at) AS refreshed_at
    FROM firings f
), contents AS (
    SELECT fired_at AS refreshed_at, ticker, date, row_id, close FROM seen
    QUALIFY dense_rank() OVER (PARTITION BY fired_at ORDER BY date DESC) <= 60
)
SELECT fired_at::DATE AS fired_on, ticker, if(fired_at = refreshed_at, 'started', 'skipped') AS decision,
       count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       round(last(close ORDER BY date, row_id)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS last_cl
FROM refreshes JOIN contents USING (refreshed_at)
WHERE ticker <> ''
GROUP BY ALL
