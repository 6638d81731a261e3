-- The newest closed quote per ticker and date.
-- uses: closed_quotes
SELECT * FROM closed_quotes
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY frame_id DESC, place DESC) = 1
