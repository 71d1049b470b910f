SELECT DISTINCT
    crash_id,
    unit_nbr,
    texts[1] AS veh_body_styl_id,
    texts[2] AS vin,
    texts[3] AS veh_make_id,
    texts[4] AS veh_dmag_scl_1_id,
    texts[5] AS veh_dmag_scl_2_id,
    texts[6] AS fin_resp_type_id,
    texts[7] AS veh_lic_state_id,
    texts[8] AS veh_color_id
FROM ${good_delivery_lines}
WHERE feed = 'units'
