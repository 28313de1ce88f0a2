WITH words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 48)) AS start,
        unnest([array_to_string(w[i:i + 49], ' ') FOR i IN range(1, len(w) - 48)]) AS passage
    FROM words
), removed AS (
    SELECT doc_id, unnest(range(start, start + 50)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
), kept AS (
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words)
    ANTI JOIN removed USING (doc_id, place)
)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(w) AS n_words FROM words) LEFT JOIN kept USING (doc_id) GROUP BY doc_id, n_words
