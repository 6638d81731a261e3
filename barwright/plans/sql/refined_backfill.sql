-- uses: usable_rows as series, published
SELECT * FROM published
