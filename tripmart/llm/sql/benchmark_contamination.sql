WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS position
    FROM texts
),
runs AS (
    SELECT is_item, id, n_words, position, list(word) OVER (
        PARTITION BY is_item, id ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM words
),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, doc.position + unnest(range(len(item.run))) AS hit
    FROM (FROM runs WHERE NOT is_item) AS doc
    JOIN (FROM runs WHERE is_item AND len(run) = least(10, n_words)) AS item
        ON doc.run[1] = item.run[1] AND doc.run[:len(item.run)] = item.run
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id, len(words)
