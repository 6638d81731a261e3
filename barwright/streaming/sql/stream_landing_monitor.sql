-- uses: dated_rows
SELECT landed_at::DATE AS landed_on, count(*) AS records, count(*) - count(date) AS undated,
       count(*) - count(nullif(ticker, '')) AS tickerless, count(*) FILTER (landed_at::DATE > date + 1) AS late,
       min(date) AS oldest_date, max(date) AS newest_date
FROM dated_rows
GROUP BY ALL
