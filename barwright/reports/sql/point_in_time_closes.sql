-- uses: entries, usable_rows
SELECT download_id, e.ticker, max(date) AS known_date, last(close ORDER BY date, row_id) AS known_close,
       (requested_at::DATE - max(date))::INT AS age_days
FROM (SELECT DISTINCT download_id, requested_at, ticker FROM entries WHERE ticker <> '') e
LEFT JOIN (SELECT * FROM usable_rows WHERE close IS NOT NULL) r ON r.ticker = e.ticker AND landed_at <= requested_at
GROUP BY download_id, e.ticker, requested_at
