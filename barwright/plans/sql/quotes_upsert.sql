-- uses: bars, newest_quotes
SELECT date, ticker, q.high, q.low, q.open, q.close, q.vol,
       CASE WHEN b.row_id IS NULL THEN 'inserted'
            WHEN (b.high, b.low, b.open, b.close, b.vol) IS NOT DISTINCT FROM (q.high, q.low, q.open, q.close, q.vol)
            THEN 'unchanged'
            ELSE 'updated' END AS action
FROM newest_quotes q LEFT JOIN bars b USING (ticker, date)
UNION ALL
SELECT date, ticker, high, low, open, close, vol, 'kept' FROM bars ANTI JOIN newest_quotes USING (ticker, date)
