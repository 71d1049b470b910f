SELECT DISTINCT crash_id, unit_nbr, vin, veh_make_id
FROM units JOIN ${injured_persons} USING (crash_id, unit_nbr)
