WITH states AS (
    SELECT 'before' AS state, * FROM units
    UNION ALL BY NAME
    SELECT 'after' AS state, * FROM ${units_merge_amendments}
),
ranked AS (
    SELECT
        state,
        veh_make_id,
        count(DISTINCT crash_id) AS crashes,
        dense_rank() OVER (PARTITION BY state ORDER BY count(DISTINCT crash_id) DESC)::INT AS place
    FROM states JOIN ${injured_persons} USING (crash_id, unit_nbr)
    WHERE veh_make_id <> 'NA'
    GROUP BY state, veh_make_id
)
SELECT
    veh_make_id,
    coalesce(max(crashes) FILTER (state = 'before'), 0) AS crashes_before,
    coalesce(max(crashes) FILTER (state = 'after'), 0) AS crashes_after,
    max(place) FILTER (state = 'before') AS rank_before,
    max(place) FILTER (state = 'after') AS rank_after
FROM ranked
GROUP BY veh_make_id
