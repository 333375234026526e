WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), passages AS (
    SELECT id AS item_id, size, array_to_string(words[start:start + size - 1], ' ') AS passage
    FROM (
        SELECT id, words, least(len(words), 13) AS size,
            unnest(range(1, len(words) - least(len(words), 13) + 2)) AS start
        FROM texts WHERE is_item AND len(words) > 0)
), following AS (
    SELECT id AS doc_id, start,
        list(word) OVER (PARTITION BY id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (
        SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS start
        FROM texts WHERE NOT is_item)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM (
        SELECT doc_id, start, array_to_string(words[1:size], ' ') AS passage
        FROM following, (SELECT DISTINCT size FROM passages))
    JOIN passages USING (passage)
), totals AS (
    SELECT doc_id AS id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE NOT is_item
