-- The series in refined form. Rounding goes through decimal text, so that ties go up as in Spark.
-- uses: indicators
SELECT row_id, ticker, date, open AS op, high AS hi, low AS lo, close AS cl, vol,
       max_10d, min_10d, ema_20d, vwap_20d
FROM (
    SELECT row_id, ticker, date, vol,
           round(COLUMNS('^(open|high|low|close|.*_[12]0d)$')::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
    FROM indicators
)
