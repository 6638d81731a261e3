-- uses: bars
SELECT ticker, count(*)::INT AS sessions, min(date) AS first_date, max(date) AS last_date,
       round(max(high)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS max_10d,
       round(min(low)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS min_10d
FROM (SELECT * FROM bars QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 10)
GROUP BY ticker
