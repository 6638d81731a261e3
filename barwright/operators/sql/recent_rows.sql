-- The usable rows of the 60 newest day files.
-- uses: usable_rows
SELECT * FROM usable_rows
WHERE date IN (SELECT DISTINCT date FROM dated_rows WHERE date IS NOT NULL ORDER BY date DESC LIMIT 60)
