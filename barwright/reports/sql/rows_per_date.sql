-- uses: dated_rows
SELECT date, count(*) AS records, count(DISTINCT nullif(ticker, '')) AS tickers,
       count(*) - count(close) AS null_closes, tickers - lag(tickers) OVER (ORDER BY date) AS ticker_change
FROM dated_rows
WHERE date IS NOT NULL
GROUP BY date
