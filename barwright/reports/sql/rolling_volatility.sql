-- uses: priced_bars
SELECT ticker, date, day_return,
       stddev_samp(day_return) OVER (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING) * sqrt(252) AS volatility_20d
FROM priced_bars
