-- uses: dated_rows
SELECT count(DISTINCT file_name) AS files_found,
       count(DISTINCT file_name) FILTER (date IS NULL) AS stray_files,
       least(count(DISTINCT date), 60) AS files_selected,
       max(date) AS latest_date
FROM dated_rows
