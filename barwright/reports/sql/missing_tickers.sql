-- uses: entries, quotes
WITH asked AS (
    SELECT e.ticker, e.download_id, count(q.symbol) > 0 AS returned
    FROM entries e LEFT JOIN quotes q ON q.download_id = e.download_id AND q.symbol = e.ticker || '.SA'
    WHERE list_length > 1 AND e.ticker <> '' AND e.download_id IN (SELECT download_id FROM quote_frames)
    GROUP BY ALL
)
SELECT ticker, count(*) AS requests, count(*) FILTER (NOT returned) AS misses,
       count(*) FILTER (last_returned_id IS NULL OR download_id > last_returned_id) AS miss_streak, last_returned_id
FROM (SELECT *, max(download_id) FILTER (returned) OVER (PARTITION BY ticker) AS last_returned_id FROM asked)
GROUP BY ticker, last_returned_id
HAVING NOT arg_max(returned, download_id)
