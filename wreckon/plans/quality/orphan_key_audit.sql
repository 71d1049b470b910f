WITH links (child_table, parent_table, by_unit) AS (
    VALUES
        ('primary_person', 'units', true),
        ('units', 'primary_person', true),
        ('charges', 'units', true),
        ('charges', 'primary_person', true),
        ('damages', 'units', false),
        ('units', 'crashes', false)
),
all_rows (name, crash_id, unit_nbr) AS (
    SELECT 'primary_person', crash_id, unit_nbr FROM (SELECT DISTINCT * FROM primary_person)
    UNION ALL SELECT 'units', crash_id, unit_nbr FROM (SELECT DISTINCT * FROM units)
    UNION ALL SELECT 'charges', crash_id, unit_nbr FROM (SELECT DISTINCT * FROM charges)
    UNION ALL SELECT 'damages', crash_id, NULL FROM (SELECT DISTINCT * FROM damages)
    UNION ALL SELECT 'crashes', crash_id, NULL FROM crashes
),
keyed AS (
    SELECT child_table, parent_table, name, crash_id, if(by_unit, unit_nbr, 0) AS unit
    FROM links JOIN all_rows ON name IN (child_table, parent_table)
),
children AS (
    SELECT * EXCLUDE name, crash_id IS NOT NULL AND unit IS NOT NULL AS has_key
    FROM keyed
    WHERE name = child_table
),
parents AS (SELECT DISTINCT * EXCLUDE name, true AS found FROM keyed WHERE name = parent_table)
SELECT
    child_table,
    parent_table,
    count(has_key) AS child_rows,
    count(*) FILTER (NOT has_key) AS null_key_rows,
    count(*) FILTER (has_key AND found IS NULL) AS orphan_rows,
    count(DISTINCT (crash_id, unit)) FILTER (has_key AND found IS NULL) AS orphan_keys
FROM links
LEFT JOIN children USING (child_table, parent_table)
LEFT JOIN parents USING (child_table, parent_table, crash_id, unit)
GROUP BY child_table, parent_table
