-- uses: bars, newest_quotes
SELECT date,
       count(*) FILTER (finding = 1) AS only_raw, count(*) FILTER (finding = 2) AS only_vendor,
       count(*) FILTER (finding = 3) AS close_differs, count(*) FILTER (finding = 4) AS volume_differs,
       count(*) FILTER (finding = 5) AS agreeing
FROM (
    SELECT date,
           CASE WHEN q.frame_id IS NULL THEN 1
                WHEN b.row_id IS NULL THEN 2
                WHEN b.close IS NULL OR abs(b.close - q.close) > 0.005 THEN 3
                WHEN b.vol IS DISTINCT FROM q.vol THEN 4
                ELSE 5 END AS finding
    FROM bars b FULL JOIN newest_quotes q USING (ticker, date)
)
WHERE date IN (SELECT date FROM newest_quotes)
GROUP BY ALL
