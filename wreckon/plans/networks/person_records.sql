SELECT DISTINCT crash_id, unit_nbr, prsn_nbr
FROM primary_person
WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
