-- Each fetch's items; null if it failed or has no list table. Unlike the library's scanner, these
-- patterns cover one level of inner spans and only the most common entities.
WITH tables AS (
    SELECT * EXCLUDE (html),
           nullif(regexp_extract(
               regexp_replace(if(http_status = 200, html, NULL), '(?is)<!--.*?-->|<script.*?</script>', '<x>', 'g'),
               '(?is)<table\s(?:[^>]*\s)?id=["'']?(?-i:rankigns)["''\s>].*?</table>'), '') AS markup
    FROM ticker_pages
), spans AS (
    SELECT * EXCLUDE (markup),
           flatten(list_transform(
               regexp_split_to_array(regexp_extract(markup, '(?is)<tbody.*'), '(?i)<tr[\s>]'),
               lambda tr: regexp_extract_all(
                   tr,
                   '(?is)<span(?:\s(?:"[^"]*"|''[^'']*''|[^>"''])*?)?\sclass='
                   || '(?-i:"(?:[^"]*\s)?font-semibold(?:\s[^"]*)?"|''(?:[^'']*\s)?font-semibold(?:\s[^'']*)?'''
                   || '|font-semibold)(?:\s[^>]*)?>((?:<span[^>]*>.*?</span>|.)*?)</span>',
                   1)[:1])) AS spans
    FROM tables
)
SELECT * EXCLUDE (spans),
       list_transform(spans, lambda span: array_to_string(list_transform(
           regexp_split_to_array(span, '<[^>]*>'),
           lambda piece: regexp_replace(
               coalesce(array_to_string(list_transform(
                   regexp_extract_all(piece, '&#?\w+;|[^&]+|&'),
                   lambda part: CASE WHEN part = '&nbsp;' THEN chr(160)
                                     WHEN part = '&amp;' THEN '&'
                                     WHEN regexp_full_match(part, '&#[0-9]+;') THEN chr(part[3:-2]::INT)
                                     ELSE part END), ''), ''),
               '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '')) AS items
FROM spans
