WITH
today AS (
    SELECT date_trunc('month', least(max(crash_ts), max(reported_ts)))::DATE AS now FROM crashes
),
timed AS (
    SELECT DISTINCT
        crash_id,
        county,
        date_trunc('month', crash_ts)::DATE AS crash_month,
        date_diff('month', crash_month, now) AS age,
        greatest(date_diff('month', crash_month, reported_ts::DATE), 0) AS delay
    FROM crashes, today
),
come AS (FROM timed WHERE delay <= age),
factors AS (
    SELECT step, count(*) FILTER (delay < step) / count(*) AS share_before
    FROM (SELECT DISTINCT delay AS step FROM come)
    JOIN come ON step BETWEEN delay AND age
    GROUP BY step
    HAVING share_before > 0
),
months AS (
    SELECT
        crash_month,
        coalesce((SELECT product(share_before) FROM factors WHERE step > age), 1) AS completeness,
        (SELECT nullif(count(*), 0) FROM come WHERE come.age = past.age) AS so_far
    FROM (SELECT crash_month, age FROM timed WHERE age >= 0 UNION SELECT now, 0 FROM today) AS past
),
outlook AS (
    SELECT *, last_value(so_far / completeness IGNORE NULLS) OVER (ORDER BY crash_month) AS total
    FROM months
),
cells AS (
    SELECT
        county,
        crash_month,
        count(*) FILTER (delay <= age) AS reported,
        count(crash_id) AS eventual
    FROM (FROM timed UNION ALL BY NAME SELECT DISTINCT county, crash_month FROM crashes, months)
    GROUP BY county, crash_month
)
SELECT
    county,
    crash_month,
    reported,
    completeness,
    reported + (1 - completeness) * coalesce(
        total * sum(reported) OVER (PARTITION BY county) / nullif(sum(reported) OVER (), 0), 0
    ) AS expected,
    eventual
FROM cells LEFT JOIN outlook USING (crash_month)
