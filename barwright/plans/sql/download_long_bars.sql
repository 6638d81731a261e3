-- uses: entries, quotes, singles
SELECT e.download_id, position, date, ticker, open, high, low, close, vol
FROM entries e JOIN quotes q ON q.download_id = e.download_id AND q.symbol = e.ticker || '.SA'
WHERE list_length > 1 AND close IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY frame_id, position)
UNION ALL
SELECT download_id, position, date, ticker, open, high, low, close, vol
FROM entries JOIN singles USING (download_id)
WHERE list_length = 1 AND close IS NOT NULL
