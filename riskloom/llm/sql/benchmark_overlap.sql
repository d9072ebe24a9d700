WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
windows AS (
    SELECT id AS item_id, unnest([words[start : start + 9] FOR start IN range(1, greatest(len(words) - 8, 2))]) AS words
    FROM texts WHERE is_item AND len(words) > 0
),
places AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([words[first : first + size - 1] FOR first IN range(1, len(words) - size + 2)]) AS words
    FROM texts, (SELECT DISTINCT len(words) AS size FROM windows) WHERE NOT is_item
),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS place FROM places JOIN windows USING (words))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
