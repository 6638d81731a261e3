-- uses: recent_rows as series, published
SELECT * EXCLUDE (row_id) FROM published WHERE ticker = 'ZUQAV11' ORDER BY date DESC
