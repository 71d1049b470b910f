-- The eight analyses for each edition in dated_persons, dated_units and dated_charges.
WITH
primary_person AS (FROM dated_persons),
units AS (FROM dated_units),
charges AS (FROM dated_charges),
colors AS (
    SELECT edition, veh_color_id
    FROM units
    WHERE veh_color_id <> 'NA'
    GROUP BY edition, veh_color_id
    QUALIFY row_number() OVER (PARTITION BY edition ORDER BY count(*) DESC, veh_color_id) <= 10
),
states AS (
    SELECT edition, veh_lic_state_id
    FROM ${car_units}
    GROUP BY edition, veh_lic_state_id
    QUALIFY 25 >= row_number() OVER (
        PARTITION BY edition ORDER BY count(DISTINCT [crash_id]) DESC, veh_lic_state_id NULLS FIRST
    )
)
SELECT DISTINCT edition, 1 AS analysis, crash_id::VARCHAR AS value_1, NULL::VARCHAR AS value_2
FROM primary_person
WHERE prsn_injry_sev_id = 'KILLED' AND prsn_gndr_id = 'MALE'
UNION ALL
SELECT DISTINCT edition, 2, vin, NULL
FROM units
WHERE veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE') AND vin IS NOT NULL
UNION ALL
SELECT edition, 3, drvr_lic_state_id, count(DISTINCT [crash_id])::VARCHAR
FROM primary_person
WHERE prsn_gndr_id = 'FEMALE'
GROUP BY edition, drvr_lic_state_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY edition ORDER BY count(DISTINCT [crash_id]) DESC, drvr_lic_state_id NULLS FIRST
)
UNION ALL
SELECT edition, 4, veh_make_id, NULL
FROM units SEMI JOIN ${injured_persons} USING (crash_id, unit_nbr)
WHERE veh_make_id <> 'NA'
GROUP BY edition, veh_make_id
QUALIFY dense_rank() OVER (PARTITION BY edition ORDER BY count(DISTINCT crash_id) DESC)
    BETWEEN 5 AND 15
UNION ALL
SELECT edition, 5, veh_body_styl_id, prsn_ethnicity_id
FROM units LEFT JOIN primary_person USING (edition, crash_id, unit_nbr)
WHERE veh_body_styl_id NOT IN ('NA', 'UNKNOWN')
GROUP BY edition, veh_body_styl_id, prsn_ethnicity_id
QUALIFY 1 = rank() OVER (
    PARTITION BY edition, veh_body_styl_id ORDER BY count(DISTINCT crash_id) DESC
)
UNION ALL
SELECT edition, 6, drvr_zip, count(DISTINCT crash_id)::VARCHAR
FROM primary_person SEMI JOIN ${car_units} USING (edition, crash_id, unit_nbr)
WHERE prsn_alc_rslt_id = 'Positive' AND drvr_zip IS NOT NULL
GROUP BY edition, drvr_zip
QUALIFY 5 >= row_number() OVER (
    PARTITION BY edition ORDER BY count(DISTINCT crash_id) DESC, drvr_zip
)
UNION ALL
SELECT DISTINCT edition, 7, crash_id::VARCHAR, NULL
FROM ${insured_wrecks} JOIN damages USING (crash_id)
WHERE contains(upper(damaged_property), 'NO DAMAGE')
UNION ALL
SELECT edition, 8, veh_make_id, NULL
FROM units
JOIN primary_person USING (edition, crash_id, unit_nbr)
SEMI JOIN ${speeding_charges} USING (edition, crash_id, unit_nbr)
SEMI JOIN colors USING (edition, veh_color_id)
SEMI JOIN states USING (edition, veh_lic_state_id)
WHERE drvr_lic_type_id IN ('COMMERCIAL DRIVER LIC.', 'OCCUPATIONAL', 'DRIVER LICENSE')
GROUP BY edition, veh_make_id
QUALIFY 5 >= row_number() OVER (
    PARTITION BY edition ORDER BY count(DISTINCT (crash_id, unit_nbr)) DESC, veh_make_id NULLS FIRST
)
