SELECT veh_make_id, veh_lic_state_id, count(DISTINCT crash_id) AS crashes
FROM units
WHERE crash_id IS NOT NULL
GROUP BY ALL
