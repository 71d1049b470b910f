SELECT
    zip_code,
    count(*) AS persons,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM ${injured_persons}) WHERE drvr_zip = zip_code)
        / persons AS injured_share,
    count(*) FILTER (prsn_alc_rslt_id = 'Positive') / persons AS alcohol_share,
    count(*) FILTER (drvr_lic_type_id = 'UNLICENSED') / persons AS unlicensed_share,
    count(*) FILTER (prsn_age < 25) / persons AS young_share
FROM (SELECT DISTINCT * FROM primary_person) JOIN zip_areas ON drvr_zip = zip_code
GROUP BY zip_code
HAVING persons >= 10
