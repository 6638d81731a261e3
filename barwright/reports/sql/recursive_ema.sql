-- uses: bars as series, indicators
SELECT ticker, date,
       list_reduce(list(close) FILTER (close IS NOT NULL) OVER (PARTITION BY ticker ORDER BY date),
                   lambda average, c: 19 / 21 * average + 2 / 21 * c) AS ema_recursive,
       ema_20d
FROM indicators
