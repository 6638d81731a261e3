-- uses: jumps
SELECT ticker, date, previous_close, close, ratio, kind FROM jumps WHERE kind IS NOT NULL
