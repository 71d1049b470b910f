WITH cells AS (
    SELECT feed, file_name, unnest(names) AS column_name, unnest(fields) AS value
    FROM ${split_delivery_lines}
    WHERE reason IS NULL
),
marked AS (
    SELECT
        feed,
        file_name,
        column_name,
        coalesce(value, '') AS code,
        count(DISTINCT file_name) OVER (PARTITION BY feed, column_name, value) = 1 AS is_new,
        if(is_new, NULL, code) AS pool
    FROM cells
    WHERE ends_with(column_name, '_id') AND column_name <> 'crash_id'
),
counts AS (
    SELECT DISTINCT
        *,
        count(*) OVER (PARTITION BY feed, column_name, file_name, code) AS uses,
        count(*) OVER (PARTITION BY feed, column_name, file_name, pool) AS k,
        count(*) OVER (PARTITION BY feed, column_name, file_name) AS n,
        count(*) OVER (PARTITION BY feed, column_name, pool) AS all_k,
        count(*) OVER (PARTITION BY feed, column_name) AS all_n
    FROM marked
),
tested AS (
    SELECT
        *,
        [k, n - k, all_k - k, all_n - n - all_k + k] AS seen,
        [n * all_k, n * (all_n - all_k), (all_n - n) * all_k, (all_n - n) * (all_n - all_k)] AS due,
        list_sum([seen[i] * ln(seen[i] * all_n / due[i]) FOR i IN range(1, 5) IF seen[i] > 0])
            * (k * all_n > n * all_k)::INTEGER AS surprise
    FROM counts
)
SELECT
    feed,
    file_name,
    column_name,
    n AS good_lines,
    greatest(max(surprise) - ln(count(*)), 0) AS drift,
    drift > ln(1000) AS flagged,
    first(code ORDER BY round(surprise * uses / k, 6) DESC, code)
        FILTER (round(surprise * uses / k, 6) > 0) AS excess_code,
    count(*) FILTER (is_new) AS new_codes
FROM tested
GROUP BY feed, file_name, column_name, n
