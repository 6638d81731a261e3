-- uses: bars as series, indicators
WITH cut AS (SELECT min(date) AS first_date FROM (SELECT DISTINCT date FROM bars ORDER BY date DESC LIMIT 60)),
first_bars AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS place
    FROM indicators
    WHERE date >= (FROM cut) AND ticker IN (SELECT ticker FROM bars WHERE date < (FROM cut))
    QUALIFY place <= 19
)
SELECT ticker, date,
       sum(close * pow(21 / 19, place)) OVER w / sum(pow(21 / 19, place)) FILTER (close IS NOT NULL) OVER w AS ema_cut,
       ema_20d AS ema_full,
       sum(close * vol) OVER w / nullif(sum(vol) OVER w, 0) AS vwap_cut,
       vwap_20d AS vwap_full
FROM first_bars
WINDOW w AS (PARTITION BY ticker ORDER BY date)
