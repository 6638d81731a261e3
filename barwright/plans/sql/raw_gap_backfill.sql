-- uses: dated_rows, newest_quotes
SELECT date, ticker, high, low, open, close, vol,
       if(date IN (SELECT date FROM dated_rows), 'ticker', 'whole_date') AS gap_kind
FROM newest_quotes ANTI JOIN dated_rows USING (ticker, date)
WHERE date BETWEEN (SELECT min(date) FROM dated_rows) AND (SELECT max(date) FROM dated_rows)
