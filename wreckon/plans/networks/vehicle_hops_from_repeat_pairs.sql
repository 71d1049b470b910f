WITH RECURSIVE
links AS MATERIALIZED ${vehicle_links},
reached (vin, hops, nearest_suspect) USING KEY (vin) AS (
    SELECT DISTINCT vin, 0, vin FROM links WHERE shared >= 3
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_suspect)
    FROM reached JOIN links USING (vin)
    WHERE other NOT IN (SELECT vin FROM recurring.reached)
    GROUP BY other
)
SELECT * FROM reached
