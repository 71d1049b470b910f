SELECT
    crash_id,
    unit_nbr,
    CASE
        WHEN is_unit IS NULL THEN 'person_only'
        WHEN is_person IS NULL THEN 'unit_only'
        ELSE 'both'
    END AS side,
    prsn_nbr,
    prsn_injry_sev_id,
    prsn_ethnicity_id,
    vin,
    veh_body_styl_id
FROM (SELECT DISTINCT *, true AS is_person FROM primary_person)
FULL JOIN (SELECT DISTINCT *, true AS is_unit FROM units) USING (crash_id, unit_nbr)
