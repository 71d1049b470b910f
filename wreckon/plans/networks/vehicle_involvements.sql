SELECT DISTINCT vin, crash_id
FROM units
WHERE length(vin) = 17 AND vin <> '99999999999999999' AND crash_id IS NOT NULL
