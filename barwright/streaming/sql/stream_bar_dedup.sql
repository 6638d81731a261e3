-- uses: usable_rows
SELECT DISTINCT date, ticker, high, low, open, close, vol FROM usable_rows
