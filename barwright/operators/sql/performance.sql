-- Each ticker's newest close, trailing returns and 52-week range.
-- uses: priced_bars
SELECT ticker, newest.date, newest.close,
       newest.close / last(bar.close ORDER BY bar.date) FILTER (newest.date - bar.date >= 28) - 1 AS return_4w,
       newest.close / last(bar.close ORDER BY bar.date) FILTER (newest.date - bar.date >= 91) - 1 AS return_13w,
       newest.close / last(bar.close ORDER BY bar.date) FILTER (newest.date - bar.date >= 364) - 1 AS return_52w,
       max(bar.close) FILTER (newest.date - bar.date < 364) AS high_52w,
       min(bar.close) FILTER (newest.date - bar.date < 364) AS low_52w,
       count(*) FILTER (newest.date - bar.date < 364)::INT AS sessions_52w
FROM (SELECT DISTINCT ON (ticker) ticker, date, close FROM priced_bars ORDER BY ticker, date DESC) AS newest
JOIN priced_bars AS bar USING (ticker)
GROUP BY ticker, newest.date, newest.close
