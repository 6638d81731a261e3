-- uses: bars as series, indicators
SELECT ticker, date, if(ema_20d > vwap_20d, 'above', 'below') AS side, ema_20d, vwap_20d
FROM indicators
WHERE abs(ema_20d - vwap_20d) > 0.0001
QUALIFY side <> lag(side) OVER (PARTITION BY ticker ORDER BY date)
