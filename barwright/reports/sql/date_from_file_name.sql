-- uses: dated_rows
SELECT file_name, date, count(*) AS records FROM dated_rows GROUP BY ALL
