WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest([
        array_to_string(words[place:place + 9], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 9, least(len(words), 1)))
    ]) AS run
    FROM texts WHERE doc_id IS NULL
), stretches AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WHERE doc_id IS NOT NULL
), document_windows AS (
    SELECT doc_id, size, place, array_to_string(ahead[:size], ' ') AS run
    FROM stretches JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(ahead)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM document_windows JOIN item_windows USING (size, run)
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT h.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT h.item_id::TEXT, ',' ORDER BY h.item_id::TEXT), ''))
        AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hit_words h USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
