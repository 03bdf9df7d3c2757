-- Every passage of a document compared with every window of the same length.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT * EXCLUDE (words), len(words) AS n, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM (SELECT *, row_number() OVER () AS text_no FROM split)
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next_words
    FROM placed
), windows AS (
    SELECT item_id, len(next_words) AS size, array_to_string(next_words, ' ') AS phrase
    FROM ahead WHERE NOT is_document AND len(next_words) = least(n, 13)
), passages AS (
    SELECT doc_id, place, size, array_to_string(next_words[:size], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT size FROM windows) WHERE is_document
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
        FROM passages JOIN windows USING (size, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE is_document
