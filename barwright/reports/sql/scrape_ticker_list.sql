-- uses: walked_items
SELECT base_url, crawl_date,
       (row_number() OVER (PARTITION BY base_url, crawl_date ORDER BY page_no, place))::INT AS position,
       page_no, ticker
FROM walked_items
