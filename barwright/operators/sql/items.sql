-- One row per item of each fetch.
-- uses: parsed_pages
SELECT * EXCLUDE (items), unnest(items) AS ticker, generate_subscripts(items, 1)::INT AS place FROM parsed_pages
