SELECT DISTINCT crash_id
FROM ${insured_wrecks} JOIN damages USING (crash_id)
WHERE contains(upper(damaged_property), 'NO DAMAGE')
