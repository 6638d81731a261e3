-- The items on the pages that each crawl gets through.
-- uses: items, last_fetches
SELECT * FROM items
WHERE page_id IN (SELECT page_id FROM last_fetches WHERE page_no BETWEEN 1 AND stop_page - 1)
