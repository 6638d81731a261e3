-- uses: entries, usable_rows
WITH latest AS (
    SELECT ticker, max(date) FILTER (close IS NOT NULL) AS latest_date, DATE '2025-02-28' AS end_date
    FROM (SELECT DISTINCT ticker FROM entries WHERE ticker <> '') LEFT JOIN usable_rows USING (ticker)
    GROUP BY ticker
)
SELECT ticker, latest_date,
       CASE WHEN latest_date IS NULL THEN 'bootstrap'
            WHEN latest_date >= end_date THEN 'up_to_date'
            WHEN latest_date + 1 < end_date - 30 THEN 'capped'
            ELSE 'incremental' END AS status,
       CASE status WHEN 'up_to_date' THEN NULL WHEN 'incremental' THEN latest_date + 1
                   ELSE end_date - 5 END AS start_date,
       end_date
FROM latest
