-- uses: priced_bars
WITH RECURSIVE moves AS (
    SELECT ticker, place, greatest(close - previous_close, 0) AS gain, greatest(previous_close - close, 0) AS loss,
           [p FOR p IN [high, low, close, previous_close] IF p > 0] AS prices,
           list_max(prices) - list_min(prices) AS span
    FROM priced_bars
), smoothed AS (
    SELECT ticker, 15::BIGINT AS place, avg(gain) AS gain, avg(loss) AS loss, avg(span) AS span
    FROM moves WHERE moves.place BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14
    UNION ALL
    SELECT m.ticker, m.place, (13 * s.gain + m.gain) / 14, (13 * s.loss + m.loss) / 14, (13 * s.span + m.span) / 14
    FROM smoothed AS s JOIN moves AS m ON m.ticker = s.ticker AND m.place = s.place + 1
)
SELECT ticker, date, 100 * gain / nullif(gain + loss, 0) AS rsi_14, span AS atr_14,
       if(place >= 20, avg(close) OVER w - 2 * stddev_pop(close) OVER w, NULL) AS band_lo,
       if(place >= 20, avg(close) OVER w + 2 * stddev_pop(close) OVER w, NULL) AS band_hi
FROM priced_bars LEFT JOIN smoothed USING (ticker, place)
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING)
