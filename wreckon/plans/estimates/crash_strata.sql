SELECT
    crash_id,
    CASE
        WHEN bool_or(prsn_injry_sev_id = 'KILLED') THEN 'fatal'
        WHEN crash_id IN (SELECT crash_id FROM ${injured_persons}) THEN 'injury'
        ELSE 'other'
    END AS stratum
FROM primary_person
WHERE crash_id IS NOT NULL
GROUP BY crash_id
