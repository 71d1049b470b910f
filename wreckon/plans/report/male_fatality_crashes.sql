SELECT DISTINCT crash_id
FROM primary_person
WHERE prsn_injry_sev_id = 'KILLED' AND prsn_gndr_id = 'MALE'
