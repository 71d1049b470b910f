SELECT crash_id, unit_nbr, vin, fin_resp_type_id, damaged_property
FROM (SELECT DISTINCT * FROM units)
JOIN (SELECT DISTINCT * FROM damages) USING (crash_id)
WHERE veh_dmag_scl_1_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
    OR veh_dmag_scl_2_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
