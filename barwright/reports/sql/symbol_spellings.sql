-- uses: entries, quotes
SELECT spelling,
       nullif(regexp_replace(translate(trim(spelling, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '\.SA$', ''), '') AS ticker,
       ticker || '.SA' AS vendor_symbol,
       count(*) FILTER (source = 'request') AS requested,
       count(*) FILTER (source = 'quote') AS quoted,
       count(*) FILTER (source = 'row') AS landed
FROM (
    SELECT ticker AS spelling, 'request' AS source FROM entries
    UNION ALL SELECT symbol, 'quote' FROM quotes
    UNION ALL SELECT ticker, 'row' FROM raw_bars
)
WHERE spelling IS NOT NULL
GROUP BY spelling
