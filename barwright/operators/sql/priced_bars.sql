-- Bars with a positive close, and their returns.
-- uses: bars
SELECT *,
       row_number() OVER w AS place,
       lag(date) OVER w AS previous_date,
       lag(close) OVER w AS previous_close,
       close / lag(close) OVER w - 1 AS day_return
FROM bars
WHERE close > 0
WINDOW w AS (PARTITION BY ticker ORDER BY date)
