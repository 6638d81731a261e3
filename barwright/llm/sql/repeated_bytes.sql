-- Texts are taken in hexadecimal, in which a byte is two characters.
WITH bytes AS (
    SELECT doc_id, generate_subscripts(pairs, 1) AS place, unnest(pairs) AS byte
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS pairs FROM documents)
), windows AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place DESC ROWS 49 PRECEDING) AS w
    FROM bytes
), judged AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM (SELECT * EXCLUDE (w), len(w) = 100 AND min(doc_id) OVER (PARTITION BY w) < doc_id AS is_later FROM windows)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND NOT after_removed) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents
LEFT JOIN (SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS after_removed FROM judged)
    USING (doc_id)
GROUP BY doc_id
