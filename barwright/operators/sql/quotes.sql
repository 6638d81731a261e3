-- One row per quote of each distinct frame, with null for NaN.
SELECT frame_id, download_id, received_at, quoted_at::DATE AS date, place, q.symbol,
       if(isnan(q.open), NULL, q.open) AS open,
       if(isnan(q.high), NULL, q.high) AS high,
       if(isnan(q.low), NULL, q.low) AS low,
       if(isnan(q.close), NULL, q.close) AS close,
       if(isnan(q.volume), NULL, q.volume) AS volume,
       try_cast(trunc(q.volume) AS BIGINT) AS vol
FROM (
    SELECT * EXCLUDE (quotes), unnest(quotes) AS q, generate_subscripts(quotes, 1) AS place
    FROM (SELECT DISTINCT ON (frame_id) * FROM quote_frames)
)
