-- The status of each distinct ticker of each download.
-- uses: entries, quotes, singles
SELECT e.download_id, e.ticker, min(e.position) AS position,
       CASE WHEN count(q.symbol) = 0 THEN 'missing' WHEN count(q.close) > 0 THEN 'ok' ELSE 'no_data' END AS status,
       count(DISTINCT q.date) FILTER (q.close IS NOT NULL) AS close_days
FROM entries e LEFT JOIN quotes q ON q.download_id = e.download_id AND q.symbol = e.ticker || '.SA'
WHERE e.list_length > 1
GROUP BY e.download_id, e.ticker
UNION ALL
SELECT e.download_id, e.ticker, 1, if(count(s.close) > 0, 'ok', 'no_data'),
       count(DISTINCT s.date) FILTER (s.close IS NOT NULL)
FROM entries e LEFT JOIN singles s USING (download_id)
WHERE e.list_length = 1
GROUP BY e.download_id, e.ticker
