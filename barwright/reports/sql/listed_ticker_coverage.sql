-- uses: items, usable_rows
WITH crawls AS (
    SELECT DISTINCT base_url, crawl_date,
           crawl_date - CASE isodow(crawl_date) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS expected_date
    FROM ticker_pages
)
SELECT c.*, count(DISTINCT i.ticker) AS listed, count(DISTINCT r.ticker) AS landed,
       landed / nullif(listed, 0) AS coverage
FROM crawls c
LEFT JOIN (SELECT * FROM items WHERE ticker <> '') i USING (base_url, crawl_date)
LEFT JOIN (SELECT * FROM usable_rows WHERE close IS NOT NULL) r ON r.ticker = i.ticker AND r.date = c.expected_date
GROUP BY c.base_url, c.crawl_date, c.expected_date
