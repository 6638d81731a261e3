-- uses: closed_quotes
SELECT date, ticker, high, low, open, close, vol
FROM closed_quotes JOIN (SELECT download_id, requested_at::DATE AS run_day FROM downloads) USING (download_id)
QUALIFY run_day = max(run_day) OVER (PARTITION BY date)
    AND row_number() OVER (PARTITION BY run_day, ticker, date ORDER BY frame_id DESC, place DESC) = 1
