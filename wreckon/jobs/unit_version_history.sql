WITH moments AS (
    SELECT
        *,
        (
            change_type, veh_body_styl_id, vin, veh_make_id, veh_dmag_scl_1_id, veh_dmag_scl_2_id,
            fin_resp_type_id, veh_lic_state_id, veh_color_id, veh_mod_year, contrib_factr_id
        ) AS content
    FROM unit_amendments
    QUALIFY 1 = row_number() OVER (
        PARTITION BY crash_id, unit_nbr, amended_ts ORDER BY amendment_id DESC
    )
),
changes AS (
    SELECT *
    FROM moments
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY crash_id, unit_nbr ORDER BY amended_ts
    )
)
SELECT
    amendment_id,
    crash_id,
    unit_nbr,
    vin,
    veh_make_id,
    amended_ts AS valid_from,
    lead(amended_ts) OVER (PARTITION BY crash_id, unit_nbr ORDER BY amended_ts) AS valid_to
FROM changes
QUALIFY change_type <> 'DELETE'
