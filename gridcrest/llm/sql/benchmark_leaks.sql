WITH texts AS (
    SELECT DISTINCT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT true, item_id, text FROM benchmark
), spaced AS (
    SELECT is_item, id, md5(text) AS version, regexp_replace(
        lower(text),
        '([\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}])',
        ' \1 ',
        'g'
    ) AS text
    FROM texts
), split AS (
    SELECT is_item, id, version, regexp_extract_all(text, '[\p{L}\p{N}]+') AS words FROM spaced
), words AS (
    SELECT is_item, id, version, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), runs AS (
    SELECT is_item, id, version, n_words, list(word) OVER five AS run
    FROM words
    WINDOW five AS (PARTITION BY is_item, id, version ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), shingles AS (
    SELECT DISTINCT is_item, id, version, array_to_string(run[1:width], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, len(run) + 1)) AS width FROM runs)
    WHERE NOT is_item OR width = least(n_words, 5)
), items AS (
    SELECT *, count(*) OVER (PARTITION BY id, version) AS n_shingles FROM shingles WHERE is_item
)
SELECT d.id AS doc_id, i.id AS item_id, n_shingles, count(*) AS n_shared, count(*) / n_shingles AS containment
FROM shingles d JOIN items i USING (shingle)
WHERE NOT d.is_item
GROUP BY d.id, d.version, i.id, i.version, n_shingles
HAVING 100 * count(*) >= 80 * n_shingles
