-- uses: audit
SELECT download_id, ticker, status, close_days FROM audit
