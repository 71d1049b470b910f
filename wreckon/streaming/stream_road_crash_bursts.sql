WITH marked AS (
    SELECT
        road_id,
        crash_ts,
        crash_ts > INTERVAL 2 HOUR + lag(crash_ts) OVER (
            PARTITION BY road_id ORDER BY crash_ts
        ) AS starts_burst
    FROM (SELECT DISTINCT * FROM crashes)
    WHERE road_id IS NOT NULL AND crash_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY road_id ORDER BY crash_ts) AS burst
    FROM marked
)
SELECT road_id, min(crash_ts) AS first_ts, max(crash_ts) AS last_ts, count(*) AS crashes
FROM numbered
GROUP BY road_id, burst
HAVING count(*) >= 2
