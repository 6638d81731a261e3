-- uses: priced_bars
SELECT t.ticker, count(*) AS pairs,
       if(count(DISTINCT m.day_return) > 1, regr_slope(t.day_return, m.day_return), NULL) AS beta,
       if(count(DISTINCT m.day_return) > 1 AND count(DISTINCT t.day_return) > 1,
          corr(t.day_return, m.day_return), NULL) AS correlation
FROM priced_bars t JOIN priced_bars m USING (date, previous_date)
WHERE m.ticker = 'ZUQAV11' AND t.ticker <> m.ticker
GROUP BY t.ticker
HAVING count(*) >= 20
