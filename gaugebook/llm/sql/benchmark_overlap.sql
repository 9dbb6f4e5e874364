WITH texts AS (
    SELECT 'document' AS side, row_number() OVER () AS row_id, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', row_number() OVER (), item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT side, row_id, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), suffixes AS MATERIALIZED (
    SELECT side, row_id, id, len(words) AS n_words, unnest(range(1, len(words) + 1)) AS start,
           unnest([words[i:i + 9] FOR i IN range(1, len(words) + 1)]) AS opening
    FROM worded
), windows AS (
    SELECT * FROM suffixes WHERE side = 'item' AND len(opening) = least(10, n_words)
), candidates AS (
    SELECT row_id, start, opening[:width] AS opening
    FROM suffixes, (SELECT DISTINCT len(opening) AS width FROM windows)
    WHERE side = 'document' AND len(opening) >= width
), hits AS MATERIALIZED (
    SELECT c.row_id, c.start, len(opening) AS width, w.id AS item_id, w.row_id AS item_row,
           c.start - w.start AS diagonal
    FROM candidates c JOIN windows w USING (opening)
), chained AS (
    SELECT *, start - row_number() OVER (PARTITION BY row_id, item_row, diagonal ORDER BY start) AS chain
    FROM hits
), matches AS (
    SELECT row_id, any_value(item_id) AS item_id, min(start) AS start, max(start + width) AS stop
    FROM chained GROUP BY row_id, item_row, diagonal, chain
), per_document AS (
    SELECT row_id, len(list_distinct(flatten(list(range(start, stop))))) AS n_hit,
           list_sort(list(DISTINCT item_id::VARCHAR)) AS items, max(stop - start) AS longest_match
    FROM matches GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated, coalesce(longest_match, 0) AS longest_match
FROM worded LEFT JOIN per_document USING (row_id)
WHERE side = 'document'
