-- uses: priced_bars
SELECT date, count(*) AS tickers,
       count(*) FILTER (close > previous_close) AS advancing,
       count(*) FILTER (close < previous_close) AS declining,
       count(*) FILTER (close = previous_close) AS unchanged,
       count(*) FILTER (place > 9 AND high > earlier_high) AS new_highs,
       count(*) FILTER (place > 9 AND low < earlier_low) AS new_lows,
       (sum(advancing - declining) OVER (ORDER BY date))::BIGINT AS ad_line
FROM (
    SELECT *, max(high) OVER nine AS earlier_high, min(low) OVER nine AS earlier_low
    FROM priced_bars
    WINDOW nine AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)
)
GROUP BY date
