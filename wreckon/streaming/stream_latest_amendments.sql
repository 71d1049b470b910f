SELECT
    crash_id,
    unit_nbr,
    amendment_id,
    change_type,
    amended_ts,
    vin,
    veh_make_id,
    count(DISTINCT amendment_id) OVER (PARTITION BY crash_id, unit_nbr) AS amendments
FROM unit_amendments
QUALIFY 1 = row_number() OVER (
    PARTITION BY crash_id, unit_nbr ORDER BY amended_ts DESC, amendment_id DESC
)
