SELECT DISTINCT
    crash_id,
    EXISTS (FROM damages WHERE damages.crash_id = wrecks.crash_id) AS has_damage_rows
FROM ${insured_wrecks} AS wrecks
WHERE crash_id IS NOT NULL
    AND NOT EXISTS (
        FROM damages
        WHERE damages.crash_id = wrecks.crash_id
            AND NOT contains(upper(damaged_property), 'NO DAMAGE')
    )
