SELECT drvr_lic_state_id, count(*) AS count
FROM (SELECT DISTINCT drvr_lic_state_id, crash_id FROM primary_person WHERE prsn_gndr_id = 'FEMALE')
GROUP BY drvr_lic_state_id
ORDER BY count DESC, drvr_lic_state_id NULLS FIRST
LIMIT 1
