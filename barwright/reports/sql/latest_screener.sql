-- uses: bars as series, indicators
SELECT ticker, date, close AS cl, close / nullif(ema_20d, 0) AS to_ema, close / nullif(vwap_20d, 0) AS to_vwap,
       (close - min_10d) / nullif(max_10d - min_10d, 0) AS range_position
FROM indicators
WHERE date = (SELECT max(date) FROM bars)
