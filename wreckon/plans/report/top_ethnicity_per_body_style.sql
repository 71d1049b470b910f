SELECT veh_body_styl_id, prsn_ethnicity_id
FROM units LEFT JOIN primary_person USING (crash_id, unit_nbr)
WHERE veh_body_styl_id NOT IN ('NA', 'UNKNOWN')
GROUP BY veh_body_styl_id, prsn_ethnicity_id
QUALIFY rank() OVER (PARTITION BY veh_body_styl_id ORDER BY count(DISTINCT crash_id) DESC) = 1
