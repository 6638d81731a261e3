-- uses: last_fetches
SELECT base_url, crawl_date, stop_page,
       coalesce(max(CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                         WHEN items IS NULL THEN 'no_table'
                         ELSE 'no_items' END) FILTER (page_no = stop_page), 'absent') AS stop_reason,
       coalesce(sum(len(items)) FILTER (page_no BETWEEN 1 AND stop_page - 1), 0)::BIGINT AS items_walked,
       coalesce(sum(len(items)) FILTER (page_no > stop_page), 0)::BIGINT AS items_lost
FROM last_fetches
GROUP BY ALL
