WITH dated AS (
    SELECT DISTINCT crash_id, county, crash_ts::DATE AS crash_date
    FROM crashes
    WHERE county IS NOT NULL AND crash_ts IS NOT NULL
),
days AS (
    SELECT
        unnest(generate_series(min(crash_date), max(crash_date), INTERVAL 1 DAY))::DATE
            AS crash_date
    FROM dated
),
daily AS (
    SELECT county, crash_date, count(crash_id) AS crashes
    FROM (FROM (SELECT DISTINCT county FROM dated), days)
    LEFT JOIN dated USING (county, crash_date)
    GROUP BY county, crash_date
)
SELECT
    *,
    if(count(*) OVER earlier = 28, sum(crashes) OVER earlier, NULL)::BIGINT AS previous_28,
    coalesce(crashes >= 3 AND 28 * crashes > 3 * previous_28, false) AS spike
FROM daily
WINDOW earlier AS (
    PARTITION BY county ORDER BY crash_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
)
