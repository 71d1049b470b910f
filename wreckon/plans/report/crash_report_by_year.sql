WITH
years AS (SELECT DISTINCT crash_id, year(crash_ts) AS crash_year FROM crashes),
dated_persons AS (
    SELECT *, coalesce(crash_year::VARCHAR, '') AS edition
    FROM primary_person LEFT JOIN years USING (crash_id)
),
dated_units AS (
    SELECT DISTINCT *, coalesce(crash_year::VARCHAR, '') AS edition
    FROM units LEFT JOIN years USING (crash_id)
),
dated_charges AS (
    SELECT *, coalesce(crash_year::VARCHAR, '') AS edition
    FROM charges LEFT JOIN years USING (crash_id)
)
SELECT try_cast(edition AS INTEGER) AS crash_year, analysis, value_1, value_2
FROM ${report_rows_by_edition}
