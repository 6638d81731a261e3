-- Priced bars, with a kind where the close jumped.
-- uses: priced_bars
SELECT *, close / previous_close AS ratio,
       CASE WHEN place = 1 OR greatest(close, previous_close) < 1.5 * least(close, previous_close) THEN NULL
            WHEN close BETWEEN 0.75 * lag(close, 2) OVER w AND 1.25 * lag(close, 2) OVER w THEN 'rebound'
            WHEN lead(close) OVER w IS NULL THEN 'unconfirmed'
            WHEN lead(close) OVER w BETWEEN 0.75 * previous_close AND 1.25 * previous_close THEN 'spike'
            ELSE 'shift' END AS kind
FROM priced_bars
WINDOW w AS (PARTITION BY ticker ORDER BY date)
