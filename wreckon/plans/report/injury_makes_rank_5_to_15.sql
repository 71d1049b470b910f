SELECT veh_make_id
FROM units JOIN ${injured_persons} USING (crash_id, unit_nbr)
WHERE veh_make_id <> 'NA'
GROUP BY veh_make_id
QUALIFY dense_rank() OVER (ORDER BY count(DISTINCT crash_id) DESC) BETWEEN 5 AND 15
