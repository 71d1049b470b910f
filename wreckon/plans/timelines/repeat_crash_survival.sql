WITH
sightings AS (
    SELECT vin, crash_id, unit_nbr, crash_ts::DATE AS day, min(day) OVER (PARTITION BY vin) AS start
    FROM units JOIN crashes USING (crash_id)
    WHERE length(vin) = 17 AND vin <> '99999999999999999' AND crash_ts IS NOT NULL
),
firsts AS (FROM sightings WHERE day = start),
drunk AS (
    SELECT vin FROM firsts JOIN primary_person USING (crash_id, unit_nbr)
    WHERE prsn_alc_rslt_id = 'Positive'
),
fast AS (SELECT vin FROM firsts JOIN ${speeding_charges} USING (crash_id, unit_nbr)),
spells AS (
    SELECT
        CASE WHEN vin IN (FROM drunk) THEN 'alcohol' WHEN vin IN (FROM fast) THEN 'speeding'
            ELSE 'other' END AS cohort,
        min(day) FILTER (day > start) AS next_day,
        coalesce(next_day, (SELECT max(crash_ts)::DATE FROM crashes)) - start AS duration_days
    FROM sightings
    GROUP BY vin, start
),
steps AS (
    SELECT
        cohort,
        duration_days::INTEGER AS duration_days,
        sum(count(*)) OVER (PARTITION BY cohort ORDER BY duration_days DESC)::BIGINT AS at_risk,
        count(next_day) AS repeats,
        count(*) - count(next_day) AS censored
    FROM spells
    GROUP BY cohort, duration_days
)
SELECT
    *,
    product(1 - repeats / at_risk) OVER (PARTITION BY cohort ORDER BY duration_days)
        AS crash_free_share
FROM steps
