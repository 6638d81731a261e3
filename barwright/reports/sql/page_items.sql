-- uses: items
SELECT page_id, place AS position, ticker FROM items
