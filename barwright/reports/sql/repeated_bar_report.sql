-- uses: usable_rows
SELECT ticker, date, count(*) AS row_count, count(DISTINCT (high, low, open, close, vol)) AS versions,
       max(row_id) AS last_row_id, min(close) AS min_close, max(close) AS max_close
FROM usable_rows
GROUP BY ticker, date
HAVING count(*) > 1
