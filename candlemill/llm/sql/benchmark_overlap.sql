WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i : i + 9], ' ')
            FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
), doc_words AS (
    SELECT id AS doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded WHERE NOT is_item
), ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
            AS words
    FROM doc_words
), occurrences AS (
    SELECT doc_id, item_id, place, size
    FROM (SELECT doc_id, place, array_to_string(words[1 : size], ' ') AS phrase
          FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words))
    JOIN windows USING (phrase)
), hit_words AS (
    SELECT doc_id, place, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM (SELECT DISTINCT doc_id, unnest(range(place, place + size)) AS place FROM occurrences)
), hits AS (
    SELECT doc_id, sum(stop - start) AS n_hit,
        string_agg(start || ':' || stop, ',' ORDER BY start) AS word_spans
    FROM (SELECT doc_id, min(place) AS start, max(place) + 1 AS stop FROM hit_words GROUP BY doc_id, run)
    GROUP BY doc_id
), items AS (
    SELECT doc_id, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM occurrences GROUP BY doc_id
)
SELECT doc_id, n_words, coalesce(n_hit, 0)::BIGINT AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated,
    coalesce(word_spans, '') AS word_spans
FROM (SELECT id AS doc_id, len(words) AS n_words FROM worded WHERE NOT is_item)
LEFT JOIN hits USING (doc_id)
LEFT JOIN items USING (doc_id)
