WITH tallies AS (
    SELECT vin, veh_make_id, count(DISTINCT crash_id) AS tally
    FROM units
    WHERE vin IS NOT NULL AND crash_id IS NOT NULL AND veh_make_id NOT IN ('NA', 'UNKNOWN')
    GROUP BY vin, veh_make_id
)
SELECT
    vin,
    count(*) AS makes,
    sum(tally)::BIGINT AS votes,
    first(veh_make_id ORDER BY tally DESC, veh_make_id) AS likely_make,
    max(tally) AS likely_votes
FROM tallies
GROUP BY vin
HAVING count(*) > 1
