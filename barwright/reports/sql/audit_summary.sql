-- uses: audit
SELECT download_id, count(status) AS total,
       count(*) FILTER (status = 'ok') AS ok_count,
       count(*) FILTER (status = 'missing') AS missing_count,
       count(*) FILTER (status = 'no_data') AS no_data_count,
       string_agg(ticker, ', ' ORDER BY position) FILTER (status = 'missing') AS missing_list,
       string_agg(ticker, ', ' ORDER BY position) FILTER (status = 'no_data') AS no_data_list
FROM downloads LEFT JOIN audit USING (download_id)
GROUP BY ALL
