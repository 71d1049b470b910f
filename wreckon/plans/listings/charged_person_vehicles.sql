SELECT crash_id, unit_nbr, prsn_nbr, drvr_lic_type_id, vin, veh_make_id, charge
FROM (SELECT DISTINCT * FROM primary_person)
JOIN (SELECT DISTINCT * FROM units) USING (crash_id, unit_nbr)
JOIN (SELECT DISTINCT * FROM charges) USING (crash_id, unit_nbr)
