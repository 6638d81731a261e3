-- Each ticker's newest usable one-ticker download, a row per day.
-- uses: entries, singles
SELECT ticker, date, download_id, adj_close / close AS factor,
       open * factor AS adj_open, high * factor AS adj_high, low * factor AS adj_low, adj_close
FROM entries JOIN singles USING (download_id)
WHERE list_length = 1 AND ticker <> '' AND close > 0 AND adj_close > 0
QUALIFY download_id = max(download_id) OVER (PARTITION BY ticker)
    AND row_number() OVER (
        PARTITION BY download_id, date
        ORDER BY quoted_at DESC, volume DESC NULLS LAST, close DESC, adj_close DESC,
                 high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) = 1
