WITH
texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
grams AS (
    SELECT doc_id, place, n, ahead[:n] AS gram
    FROM (
        SELECT *, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS ahead
        FROM placed
    ), unnest([3, 4, 5, 7, 8, 10]) AS sizes (n)
    WHERE len(ahead) >= n
    QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
),
covered AS (
    SELECT doc_id, n, count(*) AS n_covered, sum(length(word)) AS chars
    FROM (SELECT DISTINCT doc_id, n, unnest(range(place, place + n)) AS place FROM grams)
    JOIN placed USING (doc_id, place)
    GROUP BY doc_id, n
),
lines AS (
    SELECT doc_id, sum(copies - 1)::BIGINT AS repeats, sum(copies * chars) AS line_chars
    FROM (
        SELECT
            doc_id,
            count(*) AS copies,
            length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars
        FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
        GROUP BY doc_id, line
    )
    WHERE copies > 1 AND chars > 0
    GROUP BY doc_id
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        coalesce(repeats, 0) AS n_dup_lines,
        coalesce(max(n_covered) FILTER (n = 8), 0) AS n_repeat_words,
        coalesce(max(chars / word_chars) FILTER (n = 3), 0) AS dup_3gram_coverage,
        coalesce(max(chars / word_chars) FILTER (n = 4), 0) AS dup_4gram_coverage,
        coalesce(max(chars / word_chars) FILTER (n = 5), 0) AS dup_5gram_coverage,
        coalesce(max(chars / word_chars) FILTER (n = 7), 0) AS dup_7gram_coverage,
        coalesce(max(chars / word_chars) FILTER (n = 10), 0) AS dup_10gram_coverage,
        coalesce(line_chars / word_chars, 0) AS dup_line_coverage
    FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)
    GROUP BY ALL
)
SELECT
    COLUMNS('^(doc_id|n_.*|word_chars)$'),
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND dup_3gram_coverage <= 0.6 AND dup_4gram_coverage <= 0.5 AND dup_5gram_coverage <= 0.45
        AND dup_7gram_coverage <= 0.4 AND dup_10gram_coverage <= 0.35 AND dup_line_coverage <= 0.4
        AS kept,
    COLUMNS('_coverage$')
FROM measured
