WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(1, len(words) - 2)),
        lambda first: concat_ws(' ', words[first], words[first + 1], words[first + 2])
    )) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
shared AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes AS one USING (doc_id) JOIN sizes AS other ON partner = other.doc_id
    WHERE 100 * common >= 90 * (one.size + other.size - common)
),
reached AS (
    SELECT doc_id, doc_id AS member FROM texts
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON member = links.doc_id
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(member) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
