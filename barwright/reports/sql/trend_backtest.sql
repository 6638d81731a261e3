-- uses: priced_bars as series, indicators
SELECT *, product(1 + strategy_return) OVER (ORDER BY date) AS strategy_equity,
       product(1 + market_return) OVER (ORDER BY date) AS market_equity
FROM (
    SELECT date, count(*) FILTER (held) AS positions,
           coalesce(avg(move) FILTER (held), 0) AS strategy_return, coalesce(avg(move), 0) AS market_return
    FROM (
        SELECT date, if(greatest(close, previous_close) >= 1.5 * least(close, previous_close), 0, day_return) AS move,
               lag(place >= 20 AND close - ema_20d > 0.0001) OVER (PARTITION BY ticker ORDER BY date) AS held
        FROM indicators
    )
    GROUP BY date
)
