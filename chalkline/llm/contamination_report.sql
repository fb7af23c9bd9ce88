WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)),
lengths AS (SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND words != []),
windows AS (
    SELECT is_item, id, size, unnest([
        {start: i, gram: array_to_string(words[i : i + size - 1], ' ')}
        FOR i IN range(1, len(words) - size + 2)], recursive := true)
    FROM texts JOIN lengths ON NOT is_item OR size = least(len(words), 13)),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS place
        FROM windows d JOIN windows b USING (gram) WHERE b.is_item AND NOT d.is_item)
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
