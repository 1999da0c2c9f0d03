WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), items AS (
    SELECT id AS item_id, words, least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT item_id, unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run FROM items
), words AS (
    SELECT id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts WHERE NOT is_item
), runs AS (
    SELECT id, place, list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (
        SELECT id, item_id, unnest(range(place, place + len(run))) AS place
        FROM runs JOIN windows ON ahead[1] = run[1] AND ahead[:len(run)] = run
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
