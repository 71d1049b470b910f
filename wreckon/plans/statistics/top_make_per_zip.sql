SELECT drvr_zip, veh_make_id, count(DISTINCT crash_id) AS crash_count
FROM primary_person JOIN units USING (crash_id, unit_nbr)
WHERE drvr_zip IS NOT NULL AND veh_make_id <> 'NA'
GROUP BY drvr_zip, veh_make_id
QUALIFY crash_count = max(crash_count) OVER (PARTITION BY drvr_zip)
