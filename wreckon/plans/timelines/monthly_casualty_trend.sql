WITH months AS (
    SELECT
        county,
        date_trunc('month', crash_ts)::DATE AS crash_month,
        count(DISTINCT crash_id) AS crashes,
        count(DISTINCT crash_id) FILTER (prsn_injry_sev_id = 'KILLED') AS fatal_crashes
    FROM crashes LEFT JOIN primary_person USING (crash_id)
    WHERE crash_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    now.*,
    sum(now.crashes) OVER (
        PARTITION BY now.county, year(now.crash_month) ORDER BY now.crash_month
    )::BIGINT AS year_to_date,
    (now.crashes - earlier.crashes) / earlier.crashes AS change_on_year
FROM months AS now
LEFT JOIN months AS earlier
    ON earlier.county IS NOT DISTINCT FROM now.county
    AND earlier.crash_month = now.crash_month - INTERVAL 1 YEAR
