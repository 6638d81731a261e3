-- uses: adjusted_bars, usual_splits
SELECT ticker, bar.date, earlier.date AS previous_date, earlier.factor / bar.factor AS step,
       CASE WHEN step BETWEEN 0.8 AND 1 THEN 'dividend' WHEN split IS NULL THEN 'unexplained' ELSE 'split' END AS kind,
       if(kind = 'dividend', earlier.adj_close / earlier.factor * (1 - step), NULL) AS dividend
FROM adjusted_bars AS bar
ASOF JOIN (SELECT * RENAME (ticker AS same_ticker) FROM adjusted_bars) AS earlier
    ON ticker = same_ticker AND bar.date > earlier.date
LEFT JOIN usual_splits ON abs(earlier.factor / bar.factor * split - 1) <= 0.005
WHERE abs(step - 1) > 1e-5
