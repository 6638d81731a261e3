-- uses: bars as series, published
SELECT published.* EXCLUDE (row_id),
       CASE WHEN old_row_id IS NULL THEN 'inserted' WHEN old_row_id = row_id THEN 'kept' ELSE 'replaced' END AS action
FROM published
LEFT JOIN (
    SELECT ticker, date, max(row_id) AS old_row_id FROM usable_rows WHERE landed_at < '2025-02-24' GROUP BY ALL
) USING (ticker, date)
