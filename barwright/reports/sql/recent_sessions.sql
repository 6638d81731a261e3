-- uses: dated_rows
SELECT file_name, date, count(*) AS records FROM dated_rows WHERE date IS NOT NULL
GROUP BY ALL ORDER BY date DESC LIMIT 60
