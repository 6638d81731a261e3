-- uses: dated_rows
WITH refreshes (refreshed_on, state) AS (
    VALUES (DATE '2024-09-02', 'removed'), (DATE '2025-02-24', 'previous'), (DATE '2025-03-10', 'current')
), versions AS (
    SELECT * FROM refreshes JOIN dated_rows ON landed_at < refreshed_on WHERE date IS NOT NULL
    QUALIFY dense_rank() OVER (PARTITION BY refreshed_on ORDER BY date DESC) <= 60
)
SELECT refreshed_on, ticker, state, count(*) AS rows_written, if(state = 'removed', 0, count(*)) AS rows_left,
       bool_and(state = 'removed') OVER (PARTITION BY ticker) AS purged
FROM versions
WHERE ticker <> ''
GROUP BY refreshed_on, ticker, state
