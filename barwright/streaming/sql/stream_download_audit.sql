-- uses: entries, quotes
WITH counted AS (
    SELECT download_id,
           (SELECT count(DISTINCT ticker) FROM entries e WHERE e.download_id = d.download_id) AS requested,
           (SELECT count(DISTINCT frame_id) FROM quote_frames f
            WHERE f.download_id = d.download_id
              AND received_at BETWEEN d.requested_at AND d.requested_at + INTERVAL 1 HOUR) AS frames,
           (SELECT count(DISTINCT ticker)
            FROM entries e JOIN quotes q ON q.download_id = e.download_id AND symbol = ticker || '.SA'
            WHERE e.download_id = d.download_id AND close IS NOT NULL
              AND received_at BETWEEN e.requested_at AND e.requested_at + INTERVAL 1 HOUR) AS ok_tickers
    FROM downloads d
    WHERE len(tickers) > 1
)
SELECT *, CASE WHEN frames = 0 THEN 'timed_out' WHEN ok_tickers = requested THEN 'complete' ELSE 'partial' END AS status
FROM counted
