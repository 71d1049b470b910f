SELECT DISTINCT
    crash_id,
    unit_nbr,
    texts[1] AS prsn_injry_sev_id,
    texts[2] AS prsn_gndr_id,
    texts[3] AS drvr_lic_state_id,
    texts[4] AS prsn_ethnicity_id,
    texts[5] AS prsn_alc_rslt_id,
    texts[6] AS drvr_zip,
    texts[7] AS drvr_lic_type_id
FROM ${good_delivery_lines}
WHERE feed = 'primary_person'
