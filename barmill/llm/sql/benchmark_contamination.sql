WITH split AS (
    SELECT doc_id, item_id, is_item,
           regexp_extract_all({{lowered_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME
          SELECT item_id, text, true AS is_item FROM benchmark)
), phrases AS (
    SELECT item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM split
    WHERE is_item AND len(words) > 0
), windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM split, (SELECT DISTINCT size FROM phrases)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS place
    FROM windows JOIN phrases USING (size, phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE NOT is_item)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
