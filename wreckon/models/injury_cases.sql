WITH judged AS (
    SELECT *, true AS hurt FROM ${injured_persons}
    UNION ALL
    SELECT *, false FROM primary_person WHERE prsn_injry_sev_id = 'NOT INJURED'
)
SELECT crash_id, unit_nbr, bool_or(hurt) AS injured, crash_id % 5 = 0 AS held_out
FROM judged JOIN units USING (crash_id, unit_nbr)
GROUP BY crash_id, unit_nbr
