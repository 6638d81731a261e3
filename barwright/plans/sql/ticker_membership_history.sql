-- uses: items
WITH listed AS (SELECT DISTINCT base_url, crawl_date, ticker FROM items WHERE ticker <> ''),
crawls AS (SELECT base_url, crawl_date, list(ticker) AS tickers FROM listed GROUP BY ALL),
ended AS (
    SELECT *, (SELECT min(c.crawl_date) FROM crawls c
               WHERE c.base_url = l.base_url AND c.crawl_date > l.crawl_date
                 AND NOT list_contains(c.tickers, l.ticker)) AS valid_to
    FROM listed l
)
SELECT base_url, ticker, min(crawl_date) AS valid_from, valid_to, count(*) AS crawls FROM ended GROUP BY ALL
