WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST, text) AS node, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT node, doc_id, list_distinct([array_to_string(words[i:i + 2], ' ')
                                        FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]) AS shingles
    FROM split
), postings AS (
    SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.node <> b.node
    GROUP BY a.node, b.node, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(node, root) AS (
    SELECT node, node FROM sets
    UNION
    SELECT other, root FROM reached JOIN links USING (node) WHERE root < other
)
SELECT own.doc_id, len(own.shingles) AS n_shingles, head.doc_id AS component_id,
       (SELECT count(*) FROM links WHERE links.node = own.node) AS n_links
FROM sets own
JOIN (SELECT node, min(root) AS root FROM reached GROUP BY node) roots USING (node)
JOIN sets head ON head.node = roots.root
