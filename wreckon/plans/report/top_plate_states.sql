SELECT
    veh_lic_state_id,
    count(*) AS crash_count,
    row_number() OVER (ORDER BY count(*) DESC, veh_lic_state_id NULLS FIRST)::INT AS place
FROM (SELECT DISTINCT veh_lic_state_id, crash_id FROM ${car_units})
GROUP BY veh_lic_state_id
QUALIFY place <= 25
