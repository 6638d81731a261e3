-- uses: bars
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS bars, close,
       count(*) FILTER (vol = 0) AS zero_volume_bars
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run
    FROM bars
)
WHERE close IS NOT NULL
GROUP BY ticker, close, run
HAVING count(*) >= 5
