-- uses: bars
SELECT ticker, date, vol, median(vol::DOUBLE) OVER w AS usual_vol, vol / usual_vol AS ratio
FROM bars
WHERE vol >= 0
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND usual_vol > 0 AND vol >= 5 * usual_vol
