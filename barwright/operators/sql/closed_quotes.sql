-- Quotes with a close and a ticker.
-- uses: quotes
SELECT *, symbol[:-4] AS ticker FROM quotes WHERE close IS NOT NULL AND symbol LIKE '_%.SA'
