-- uses: closed_quotes
SELECT ticker, date, frame_id, download_id,
       lag(close) OVER w AS old_close, close AS new_close, lag(volume) OVER w AS old_volume, volume AS new_volume
FROM (SELECT * FROM closed_quotes QUALIFY place = max(place) OVER (PARTITION BY frame_id, ticker))
WINDOW w AS (PARTITION BY ticker, date ORDER BY frame_id)
QUALIFY row_number() OVER w > 1 AND (old_close <> new_close OR old_volume IS DISTINCT FROM new_volume)
