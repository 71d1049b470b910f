WITH counties AS (
    SELECT county, coalesce(sum(population), 0)::BIGINT AS population FROM zip_areas GROUP BY county
),
drinkers AS (
    SELECT county, crash_id
    FROM primary_person JOIN zip_areas ON left(drvr_zip, 5) = zip_code
    WHERE prsn_alc_rslt_id = 'Positive'
)
SELECT
    county,
    population,
    count(DISTINCT crash_id) AS alcohol_crashes,
    CASE WHEN population > 0 THEN 100000 * alcohol_crashes / population END AS per_100k
FROM counties LEFT JOIN drinkers USING (county)
GROUP BY county, population
