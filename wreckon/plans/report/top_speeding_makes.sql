SELECT veh_make_id
FROM units
JOIN primary_person USING (crash_id, unit_nbr)
JOIN ${speeding_charges} USING (crash_id, unit_nbr)
WHERE drvr_lic_type_id IN ('COMMERCIAL DRIVER LIC.', 'OCCUPATIONAL', 'DRIVER LICENSE')
    AND veh_color_id IN (SELECT veh_color_id FROM ${top_vehicle_colors})
    AND veh_lic_state_id IN (SELECT veh_lic_state_id FROM ${top_plate_states})
GROUP BY veh_make_id
ORDER BY count(DISTINCT (crash_id, unit_nbr)) DESC, veh_make_id NULLS FIRST
LIMIT 5
