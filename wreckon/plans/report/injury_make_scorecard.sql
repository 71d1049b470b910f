WITH makes AS (
    SELECT
        veh_make_id,
        count(DISTINCT crash_id) AS crashes,
        count(DISTINCT crash_id) FILTER (prsn_injry_sev_id IS NOT NULL) AS injury_crashes,
        count(DISTINCT crash_id) FILTER (prsn_injry_sev_id = 'KILLED') AS fatal_crashes
    FROM units LEFT JOIN ${injured_persons} USING (crash_id, unit_nbr)
    WHERE crash_id IS NOT NULL AND veh_make_id <> 'NA'
    GROUP BY veh_make_id
)
SELECT
    *,
    injury_crashes / crashes AS injury_rate,
    dense_rank() OVER (ORDER BY injury_crashes DESC)::INT AS injury_rank
FROM makes
