WITH counts AS (
    SELECT
        date_trunc('month', crash_ts)::DATE AS crash_month,
        county,
        count(DISTINCT crash_id) FILTER (reported_ts < TIMESTAMP '2024-07-01') AS crashes_before,
        count(DISTINCT crash_id) AS crashes_after
    FROM crashes
    WHERE crash_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    bool_or(crashes_after > crashes_before) OVER (PARTITION BY crash_month) AS month_rewritten
FROM counts
