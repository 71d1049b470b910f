WITH RECURSIVE
involvements AS MATERIALIZED ${vehicle_involvements},
links AS MATERIALIZED ${vehicle_links},
reach AS (
    SELECT DISTINCT vin AS origin, vin FROM involvements
    UNION
    SELECT origin, other FROM reach JOIN links USING (vin) WHERE other > origin
),
members AS (SELECT vin, min(origin) AS network_vin FROM reach GROUP BY vin),
networks AS (
    SELECT
        network_vin,
        count(DISTINCT vin) AS network_vehicles,
        count(DISTINCT crash_id) AS network_crashes
    FROM members JOIN involvements USING (vin)
    GROUP BY network_vin
)
SELECT * FROM members JOIN networks USING (network_vin)
