WITH
texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL
    SELECT item_id, true, text FROM benchmark
),
split AS (
    SELECT row_number() OVER () AS row_nbr, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
placed AS (
    SELECT id, is_item, place, n_words, list(word) OVER (
        PARTITION BY row_nbr ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (
        SELECT
            * EXCLUDE (words),
            len(words) AS n_words,
            unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM split
    )
),
phrases AS (
    SELECT id AS item_id, ahead AS phrase, len(ahead) AS n
    FROM placed
    WHERE is_item AND n = least(n_words, 10)
),
hits AS (
    SELECT id, item_id::VARCHAR AS item_id, unnest(range(place, place + n)) AS hit
    FROM (SELECT *, ahead[:n] AS phrase FROM placed, (SELECT DISTINCT n FROM phrases))
    JOIN phrases USING (phrase, n)
    WHERE NOT is_item
)
SELECT
    id AS doc_id,
    n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
