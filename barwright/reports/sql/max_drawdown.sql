-- uses: priced_bars
WITH falls AS (
    SELECT ticker, date, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak, 1 - close / peak AS depth
    FROM priced_bars
), troughs AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY depth DESC, date) = 1
)
SELECT ticker, depth AS max_drawdown,
       min(b.date) FILTER (depth > 0 AND b.close = peak) AS peak_date,
       if(depth > 0, t.date, NULL) AS trough_date,
       min(b.date) FILTER (depth > 0 AND b.date > t.date AND b.close >= peak) AS recovery_date
FROM troughs t JOIN priced_bars b USING (ticker)
GROUP BY ticker, depth, t.date
