SELECT drvr_zip, count(DISTINCT crash_id) AS crash_count
FROM primary_person JOIN ${car_units} USING (crash_id, unit_nbr)
WHERE prsn_alc_rslt_id = 'Positive' AND drvr_zip IS NOT NULL
GROUP BY drvr_zip
ORDER BY crash_count DESC, drvr_zip
LIMIT 5
