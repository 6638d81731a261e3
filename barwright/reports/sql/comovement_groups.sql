-- uses: correlations
WITH RECURSIVE links AS (
    SELECT ticker_a, ticker_b FROM correlations WHERE correlation >= 0.9
), reached (ticker, other) AS (
    SELECT * FROM links
    UNION
    SELECT ticker, ticker_b FROM reached JOIN links ON ticker_a = other
)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reached GROUP BY ticker
