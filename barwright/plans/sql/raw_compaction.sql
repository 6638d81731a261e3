-- uses: bars
SELECT date_trunc('month', r.date)::DATE AS month,
       count(DISTINCT r.file_name) AS files_in, count(*) AS rows_in,
       count(b.row_id) AS rows_out, count(DISTINCT b.ticker) AS tickers, sum(b.vol)::BIGINT AS total_vol
FROM dated_rows r LEFT JOIN bars b ON b.row_id = r.row_id
WHERE r.date IS NOT NULL
GROUP BY ALL
