-- uses: usable_rows
WITH present AS (SELECT DISTINCT ticker, date FROM usable_rows),
absent AS (
    SELECT ticker, date
    FROM (SELECT ticker, min(date) AS first_date FROM present GROUP BY ticker)
    JOIN (SELECT DISTINCT date FROM present) ON date > first_date
    EXCEPT SELECT * FROM present
)
SELECT a.ticker, min(a.date) AS gap_start, max(a.date) AS gap_end, count(*) AS sessions_missed,
       max(a.date) = (SELECT max(date) FROM present) AS ongoing
FROM absent a ASOF JOIN present p ON p.ticker = a.ticker AND p.date < a.date
GROUP BY a.ticker, p.date
