-- uses: priced_bars, usual_splits
SELECT ticker, date, split, shares, open / shares AS adj_open, high / shares AS adj_high,
       low / shares AS adj_low, close / shares AS adj_close, vol * shares AS adj_vol
FROM (
    SELECT *, coalesce(product(split) OVER later, 1) AS shares
    FROM (
        SELECT *, abs(lag(close, 2) OVER w / previous_close - 1) <= 0.2 AND abs(lead(close) OVER w / close - 1) <= 0.2
                  AND date - previous_date <= 7 AS is_step
        FROM priced_bars
        WINDOW w AS (PARTITION BY ticker ORDER BY date)
    )
    LEFT JOIN usual_splits ON is_step AND abs(close / previous_close * split - 1) <= 0.05
    WINDOW later AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
