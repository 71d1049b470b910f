SELECT drvr_lic_state_id, count(DISTINCT [crash_id]) AS crash_count
FROM primary_person
WHERE prsn_gndr_id = 'FEMALE'
GROUP BY drvr_lic_state_id
