SELECT
    crash_id,
    unit_nbr,
    max(CASE prsn_alc_rslt_id WHEN 'Positive' THEN true WHEN 'Negative' THEN false END)
        AS tested_positive,
    crash_id % 5 = 0 AS held_out
FROM primary_person
WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
GROUP BY crash_id, unit_nbr
