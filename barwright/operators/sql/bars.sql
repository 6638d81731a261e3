-- The last row written per ticker and date.
-- uses: usable_rows
SELECT * FROM usable_rows QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, date)
