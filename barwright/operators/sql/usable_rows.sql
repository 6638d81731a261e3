-- Raw rows with a date and a ticker.
-- uses: dated_rows
SELECT * FROM dated_rows WHERE date IS NOT NULL AND ticker <> ''
