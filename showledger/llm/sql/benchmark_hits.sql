WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), probes AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT size FROM probes) ON size <= len(words) WHERE doc_id IS NOT NULL
), hit_words AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS place FROM runs JOIN probes USING (size, phrase)
)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hit_words USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
