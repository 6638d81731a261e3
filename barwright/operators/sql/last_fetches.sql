-- The last fetch of each page, with the page at which its crawl stops.
-- uses: parsed_pages
SELECT *,
       list_min(list_filter(range(1, coalesce(len(filled), 0) + 2),
                            lambda n: NOT coalesce(list_contains(filled, n), false)))::INT AS stop_page
FROM (
    SELECT *, list(page_no) FILTER (len(items) > 0) OVER (PARTITION BY base_url, crawl_date) AS filled
    FROM parsed_pages
    WHERE page_id IN (SELECT max(page_id) FROM ticker_pages GROUP BY base_url, crawl_date, page_no)
)
