WITH text_columns AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE table_name IN ('primary_person', 'units', 'charges', 'damages') AND data_type = 'VARCHAR'
),
all_rows AS (
    SELECT 'primary_person' AS table_name, COLUMNS(*)::VARCHAR FROM primary_person
    UNION ALL BY NAME SELECT 'units' AS table_name, COLUMNS(*)::VARCHAR FROM units
    UNION ALL BY NAME SELECT 'charges' AS table_name, COLUMNS(*)::VARCHAR FROM charges
    UNION ALL BY NAME SELECT 'damages' AS table_name, COLUMNS(*)::VARCHAR FROM damages
),
sizes AS (SELECT table_name, count(*) AS size FROM all_rows GROUP BY table_name),
frequencies AS (
    SELECT table_name, column_name, value, count(*) AS uses
    FROM all_rows UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    coalesce(size, 0) AS row_count,
    (row_count - coalesce(sum(uses), 0))::BIGINT AS null_count,
    coalesce(sum(uses) FILTER (value IN ('NA', 'UNKNOWN')), 0)::BIGINT AS sentinels,
    count(value) AS distinct_values,
    max(length(value))::INT AS max_length,
    first(value ORDER BY uses DESC, value) AS top_value,
    coalesce(max(uses), 0) AS top_count
FROM text_columns
LEFT JOIN sizes USING (table_name)
LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name, size
