WITH cells AS (
    SELECT *, upper(split_part(name, '_', 1)) AS ticker, name[strpos(name, '_') + 1:] AS field
    FROM (UNPIVOT (SELECT row_number() OVER () AS line, * FROM wide_quotes)
          ON COLUMNS(* EXCLUDE (line, poll_id, quoted_at)))
    WHERE NOT isnan(value)
)
SELECT poll_id, quoted_at::DATE AS date, ticker,
       max(value) FILTER (field = 'open') AS open,
       max(value) FILTER (field = 'high') AS high,
       max(value) FILTER (field = 'low') AS low,
       max(value) FILTER (field = 'close') AS close,
       trunc(max(value) FILTER (field = 'volume'))::BIGINT AS vol
FROM cells
GROUP BY line, poll_id, quoted_at, ticker
HAVING close IS NOT NULL
