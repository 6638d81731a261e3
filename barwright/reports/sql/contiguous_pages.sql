-- uses: walked_items
SELECT base_url, crawl_date, page_no, page_id, count(*)::INT AS item_count FROM walked_items GROUP BY ALL
