-- uses: priced_bars
SELECT date, if(day_return > 0, 'gain', 'loss') AS side,
       (row_number() OVER (PARTITION BY date, side ORDER BY abs(day_return) DESC, ticker))::INT AS position,
       ticker, close, day_return
FROM priced_bars
WHERE day_return <> 0
QUALIFY position <= 10
