-- uses: bars as series, published
SELECT * EXCLUDE (row_id) FROM published
WHERE date IN (SELECT DISTINCT date FROM bars ORDER BY date DESC LIMIT 60)
