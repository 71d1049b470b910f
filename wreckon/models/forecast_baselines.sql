WITH dated AS (
    SELECT DISTINCT crash_id, county, date_trunc('month', crash_ts)::DATE AS crash_month
    FROM crashes
    WHERE county IS NOT NULL
),
past AS (SELECT * FROM dated WHERE year(crash_month) < 2024),
months AS (
    SELECT
        county,
        make_date(2024, unnest(range(1, 13)), 1) AS crash_month,
        count(*) / (SELECT date_diff('month', min(crash_month), DATE '2024-01-01') FROM past)
            AS baseline
    FROM past
    GROUP BY county
)
SELECT county, crash_month, count(crash_id) AS actual, baseline
FROM months LEFT JOIN dated USING (county, crash_month)
GROUP BY ALL
