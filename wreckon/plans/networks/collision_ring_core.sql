WITH RECURSIVE
involvements AS MATERIALIZED ${vehicle_involvements},
-- Each step keeps the rows that still qualify, until a step has removed none.
peeled AS (
    SELECT 0 AS step, vin, crash_id, -1::BIGINT AS rows_before FROM involvements
    UNION ALL
    SELECT step + 1, vin, crash_id, rows_now
    FROM (
        SELECT *, count(*) OVER () AS rows_now
        FROM peeled
        QUALIFY rows_now <> rows_before
            AND count(*) OVER (PARTITION BY crash_id) >= 2
            AND count(*) OVER (PARTITION BY vin) >= 3
    )
),
core AS (SELECT * FROM peeled QUALIFY count(*) OVER (PARTITION BY step) = rows_before)
SELECT
    vin,
    count(*) AS core_crashes,
    (SELECT count(*) FROM involvements WHERE involvements.vin = core.vin) AS all_crashes
FROM core
GROUP BY vin
