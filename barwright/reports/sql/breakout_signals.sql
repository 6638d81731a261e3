-- uses: priced_bars
SELECT ticker, date,
       CASE WHEN close > max(high) OVER ten THEN 'up' WHEN close < min(low) OVER ten THEN 'down' END AS direction,
       close, if(direction = 'up', max(high) OVER ten, min(low) OVER ten) AS level,
       lead(close, 5) OVER w / close - 1 AS return_5, lead(close, 20) OVER w / close - 1 AS return_20
FROM priced_bars
WINDOW w AS (PARTITION BY ticker ORDER BY date),
       ten AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY place > 10 AND direction IS NOT NULL
