WITH ids AS (
    SELECT crash_id AS id FROM primary_person
    UNION SELECT crash_id FROM units
    UNION SELECT crash_id FROM charges
    UNION SELECT crash_id FROM damages
    UNION SELECT crash_id FROM crashes
),
persons AS (SELECT DISTINCT * FROM primary_person),
hurt AS (SELECT DISTINCT * FROM ${injured_persons})
SELECT
    id AS crash_id,
    crash_ts,
    county,
    (SELECT count(DISTINCT unit_nbr) FROM units WHERE crash_id = id) AS unit_count,
    (SELECT count(*) FROM persons WHERE crash_id = id) AS person_rows,
    (SELECT count(*) FROM hurt WHERE crash_id = id) AS injured,
    (SELECT count(*) FROM hurt WHERE crash_id = id AND prsn_injry_sev_id = 'KILLED') AS killed,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM charges) WHERE crash_id = id) AS charge_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM damages) WHERE crash_id = id) AS damage_rows,
    EXISTS (FROM persons WHERE crash_id = id AND prsn_alc_rslt_id = 'Positive') AS alcohol,
    EXISTS (FROM ${speeding_charges} WHERE crash_id = id) AS speeding
FROM ids
LEFT JOIN (SELECT DISTINCT crash_id AS id, crash_ts, county FROM crashes) USING (id)
WHERE id IS NOT NULL
