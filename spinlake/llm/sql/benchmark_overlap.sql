WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), spans AS (
    SELECT DISTINCT least(len(words), 10) AS span FROM split WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, span, unnest(range(1, len(words) - span + 2)) AS first,
           unnest([array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS passage
    FROM split JOIN spans ON side = 'document' OR span = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.first, d.first + d.span)) AS word
    FROM windows d JOIN windows i USING (passage) WHERE d.side = 'document' AND i.side = 'item'
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE side = 'document' GROUP BY ALL
