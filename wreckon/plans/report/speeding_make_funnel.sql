WITH speeders AS (
    SELECT
        veh_make_id,
        (crash_id, unit_nbr) AS unit,
        drvr_lic_type_id IN ('COMMERCIAL DRIVER LIC.', 'OCCUPATIONAL', 'DRIVER LICENSE')
            AS licensed,
        veh_color_id IN (SELECT veh_color_id FROM ${top_vehicle_colors}) AS color,
        veh_lic_state_id IN (SELECT veh_lic_state_id FROM ${top_plate_states}) AS state
    FROM units
    JOIN ${speeding_charges} USING (crash_id, unit_nbr)
    LEFT JOIN primary_person USING (crash_id, unit_nbr)
)
SELECT
    veh_make_id,
    count(DISTINCT unit) AS speeding_units,
    count(DISTINCT unit) FILTER (licensed) AS licensed_units,
    count(DISTINCT unit) FILTER (licensed AND color) AS color_units,
    count(DISTINCT unit) FILTER (licensed AND color AND state) AS state_units
FROM speeders
GROUP BY veh_make_id
