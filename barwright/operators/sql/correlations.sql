-- The correlation of every two tickers, and of each with itself, over the 60 newest returns.
-- uses: priced_bars
WITH recent AS (
    SELECT * FROM priced_bars
    WHERE date IN (SELECT DISTINCT date FROM priced_bars ORDER BY date DESC LIMIT 61)
    QUALIFY count(*) OVER (PARTITION BY ticker) = 61 AND date > min(date) OVER (PARTITION BY ticker)
), moving AS (
    SELECT * FROM recent
    QUALIFY min(day_return) OVER (PARTITION BY ticker) < max(day_return) OVER (PARTITION BY ticker)
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, corr(a.day_return, b.day_return) AS correlation
FROM moving a JOIN moving b USING (date)
GROUP BY ALL
