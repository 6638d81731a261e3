-- uses: priced_bars
WITH chosen AS (
    SELECT ticker FROM priced_bars WHERE vol > 0 GROUP BY ticker ORDER BY sum(close * vol) DESC, ticker LIMIT 50
), moves AS (
    SELECT * FROM priced_bars SEMI JOIN chosen USING (ticker) WHERE day_return IS NOT NULL
), paired AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, a.day_return AS x, b.day_return AS y
    FROM moves a JOIN moves b USING (date)
)
SELECT ticker_a, ticker_b, count(x) AS days,
       if(count(x) >= 20 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (SELECT a.ticker AS ticker_a, b.ticker AS ticker_b FROM chosen a JOIN chosen b ON a.ticker < b.ticker)
LEFT JOIN paired USING (ticker_a, ticker_b)
GROUP BY ALL
