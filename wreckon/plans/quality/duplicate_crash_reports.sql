WITH timed AS (
    SELECT DISTINCT vin, crash_id, epoch_us(crash_ts) AS micros
    FROM ${vehicle_involvements} JOIN crashes USING (crash_id)
)
SELECT
    a.crash_id AS crash_id_a,
    b.crash_id AS crash_id_b,
    count(*) AS shared_vehicles,
    abs(a.micros - b.micros) // 1000000 AS seconds_apart
FROM timed AS a JOIN timed AS b USING (vin)
WHERE a.crash_id < b.crash_id AND abs(a.micros - b.micros) <= 3600000000
GROUP BY ALL
