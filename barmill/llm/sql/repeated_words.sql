WITH words AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS word,
           unnest([array_to_string(parts[i:i + 34], ' ') FOR i IN range(1, len(parts) - 33)]) AS passage
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)
), starts AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS starts_repeat FROM words
), judged AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
                  AS is_removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
