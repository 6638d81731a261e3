-- uses: dated_rows
SELECT landed_on, expected_date, arrived_on, coalesce(arrived_on <= landed_on, false) AS present
FROM (
    SELECT DISTINCT landed_at::DATE AS landed_on,
           landed_on - CASE isodow(landed_on) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS expected_date
    FROM raw_bars
)
LEFT JOIN (SELECT date, min(landed_at)::DATE AS arrived_on FROM dated_rows GROUP BY date) ON date = expected_date
