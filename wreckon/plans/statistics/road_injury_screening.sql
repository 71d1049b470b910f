WITH roads AS (
    SELECT
        road_id,
        count(DISTINCT crash_id) AS size,
        count(DISTINCT crash_id) FILTER (prsn_injry_sev_id IS NOT NULL) AS hurt
    FROM crashes LEFT JOIN ${injured_persons} USING (crash_id)
    WHERE road_id IS NOT NULL
    GROUP BY road_id
),
centred AS (SELECT *, sum(hurt) OVER () / sum(size) OVER () AS mean FROM roads),
spread AS (
    SELECT
        *,
        sum(size * pow(hurt / size - mean, 2)) OVER () / sum(size) OVER ()
            - mean * (1 - mean) / avg(size) OVER () AS variance
    FROM centred
)
SELECT
    road_id,
    size AS crashes,
    hurt AS injury_crashes,
    mean + (hurt / size - mean)
        * if(variance > 0, variance / (variance + mean * (1 - mean) / size), 0) AS smoothed_share,
    size * (smoothed_share - mean) AS excess_injury_crashes
FROM spread
