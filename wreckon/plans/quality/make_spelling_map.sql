WITH spellings AS (
    SELECT
        veh_make_id,
        upper(replace(trim(veh_make_id, ' '), 'ß', 'ss')) AS word,
        count(*) AS unit_rows
    FROM units
    WHERE veh_make_id NOT IN ('NA', 'UNKNOWN')
    GROUP BY veh_make_id
),
words AS (SELECT word, sum(unit_rows) AS weight FROM spellings GROUP BY word),
-- DuckDB's levenshtein counts bytes, so the three kinds of edit are spelt out on characters.
corrections AS (
    SELECT a.word, first(b.word ORDER BY b.weight DESC, b.word) AS correction
    FROM words AS a
    JOIN words AS b ON b.weight >= 10 * a.weight
    WHERE list_bool_or([
        left(a.word, i) = left(b.word, i) AND (
            substr(a.word, i + 2) = substr(b.word, i + 2)
            OR substr(a.word, i + 1) = substr(b.word, i + 2)
            OR substr(a.word, i + 2) = substr(b.word, i + 1)
        )
        FOR i IN range(length(a.word) + 1)
    ])
    GROUP BY a.word
)
SELECT veh_make_id, coalesce(correction, word) AS usual_make, unit_rows
FROM spellings LEFT JOIN corrections USING (word)
