WITH RECURSIVE worded AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS word,
            generate_subscripts(words, 1) AS word_no
        FROM worded
    )
    QUALIFY word_no <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) AS both_have
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = partner
    WHERE 100 * both_have >= 80 * (a.size + b.size - both_have)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id,
    size AS n_shingles,
    min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, size
