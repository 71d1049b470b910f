SELECT
    veh_make_id,
    veh_body_styl_id,
    count(*) AS unit_rows,
    count(vin) AS rows_with_vin,
    count(DISTINCT vin) AS vins,
    count(DISTINCT crash_id) AS crashes,
    count(DISTINCT [crash_id]) AS crashes_with_null
FROM (SELECT DISTINCT * FROM units)
GROUP BY ALL
