WITH words AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(w), 13) AS width FROM words WHERE is_item AND len(w) > 0
), windows AS (
    SELECT id, is_item, width, unnest(range(1, len(w) - width + 2)) AS start,
        unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS passage
    FROM words JOIN widths ON NOT is_item OR width = least(len(w), 13)
), hit AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i USING (passage) WHERE i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, len(w) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM words LEFT JOIN hit USING (id) WHERE NOT is_item GROUP BY id, len(w)
