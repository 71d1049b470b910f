SELECT *
FROM primary_person
WHERE prsn_injry_sev_id IN (
    'KILLED', 'INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY'
)
