-- uses: priced_bars
WITH grid AS (
    SELECT ticker, date
    FROM (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM priced_bars GROUP BY ticker)
    JOIN (SELECT DISTINCT date FROM priced_bars) ON date BETWEEN first_date AND last_date
)
SELECT g.ticker, g.date, b.close, b.date AS source_date,
       (row_number() OVER (PARTITION BY g.ticker, b.date ORDER BY g.date) - 1)::INT AS sessions_stale
FROM grid g ASOF JOIN priced_bars b ON b.ticker = g.ticker AND b.date <= g.date
