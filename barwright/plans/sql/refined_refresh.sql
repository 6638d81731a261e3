-- uses: recent_rows as series, published
SELECT * EXCLUDE (row_id) FROM published
