-- The flat answers, with null for NaN.
SELECT download_id, quoted_at, quoted_at::DATE AS date,
       if(isnan(open), NULL, open) AS open,
       if(isnan(high), NULL, high) AS high,
       if(isnan(low), NULL, low) AS low,
       if(isnan(close), NULL, close) AS close,
       if(isnan(adj_close), NULL, adj_close) AS adj_close,
       if(isnan(volume), NULL, volume) AS volume,
       try_cast(trunc(single_quotes.volume) AS BIGINT) AS vol
FROM single_quotes
