SELECT
    grouping(drvr_lic_state_id, prsn_gndr_id, prsn_injry_sev_id)::INT AS total_level,
    drvr_lic_state_id,
    prsn_gndr_id,
    prsn_injry_sev_id,
    count(*) AS persons,
    count(DISTINCT crash_id) AS crashes
FROM (SELECT DISTINCT * FROM primary_person)
GROUP BY CUBE (drvr_lic_state_id, prsn_gndr_id, prsn_injry_sev_id)
HAVING count(*) > 0
