-- uses: bars as series, published
SELECT ticker, date, cl, max_10d, min_10d, ema_20d, vwap_20d FROM published
QUALIFY date = max(date) OVER (PARTITION BY ticker)
