-- uses: items
SELECT ticker, min(crawl_date) AS first_seen, max(crawl_date) AS last_seen, count(*) AS sightings
FROM items
WHERE ticker <> ''
GROUP BY ticker
