-- uses: walked_items, dated_rows, quotes
WITH plan AS (
    SELECT DATE '2025-03-09' AS end_date,
           if(DATE '2025-03-09' - (max(date) + 1) <= 30, max(date) + 1, DATE '2025-03-04') AS start_date
    FROM dated_rows
), wanted AS (
    SELECT * FROM quotes
    WHERE close IS NOT NULL AND date BETWEEN (SELECT start_date FROM plan) AND (SELECT end_date FROM plan)
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY frame_id DESC, place DESC) = 1
)
SELECT date, ticker, high, low, open, close, vol
FROM walked_items JOIN wanted ON symbol = ticker || '.SA'
WHERE crawl_date = DATE '2025-03-10'
