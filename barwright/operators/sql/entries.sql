-- The non-null entries of each request.
SELECT * FROM (
    SELECT download_id, requested_at, len(tickers) AS list_length,
           unnest(tickers) AS ticker, generate_subscripts(tickers, 1)::INT AS position
    FROM downloads
)
WHERE ticker IS NOT NULL
