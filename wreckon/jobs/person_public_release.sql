WITH
by_zip AS (
    SELECT
        *,
        nullif(regexp_extract(drvr_zip, '^[0-9]{5}'), '') AS zip,
        if(prsn_age BETWEEN 0 AND 119, prsn_age // 10 * 10, NULL) AS age,
        (age, prsn_gndr_id, prsn_ethnicity_id) AS others,
        count(*) OVER (PARTITION BY zip, others) >= 5 AS at_0
    FROM (SELECT DISTINCT * FROM primary_person)
),
by_area AS (SELECT *, count(*) OVER (PARTITION BY at_0, zip[:3], others) >= 5 AS at_1 FROM by_zip),
by_others AS (
    SELECT *, count(*) OVER (PARTITION BY at_0 OR at_1, others) >= 5 AS at_2 FROM by_area
)
SELECT
    CASE WHEN at_0 THEN 0 WHEN at_1 THEN 1 WHEN at_2 THEN 2 ELSE 3 END AS release_level,
    CASE release_level WHEN 0 THEN zip WHEN 1 THEN zip[:3] END AS zip_area,
    if(release_level < 3, age, NULL) AS age_from,
    if(release_level < 3, prsn_gndr_id, NULL) AS prsn_gndr_id,
    if(release_level < 3, prsn_ethnicity_id, NULL) AS prsn_ethnicity_id,
    prsn_injry_sev_id,
    prsn_alc_rslt_id,
    prsn_rest_id
FROM by_others
