WITH located AS (
    SELECT DISTINCT
        crash_id, road_id, epoch_us(crash_ts) AS micros, east_m::DOUBLE AS x, north_m::DOUBLE AS y
    FROM crashes
    WHERE east_m IS NOT NULL AND north_m IS NOT NULL AND (east_m <> 0 OR north_m <> 0)
),
pairs AS (
    SELECT
        later.crash_id,
        earlier.crash_id AS forerunner,
        later.micros - earlier.micros AS gap,
        pow(later.x - earlier.x, 2) + pow(later.y - earlier.y, 2) AS squared
    FROM located AS later JOIN located AS earlier USING (road_id)
    WHERE gap BETWEEN 1 AND 3600000000 AND squared <= 1000000
)
SELECT
    crash_id,
    first(forerunner ORDER BY squared, forerunner) AS primary_crash_id,
    count(*) AS forerunners,
    first(gap ORDER BY squared, forerunner) // 1000000 AS seconds_after,
    sqrt(min(squared)) AS distance_m
FROM pairs
GROUP BY crash_id
