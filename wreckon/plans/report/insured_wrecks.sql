SELECT *
FROM ${car_units}
WHERE fin_resp_type_id <> 'NA'
    AND (
        veh_dmag_scl_1_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
        OR veh_dmag_scl_2_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
    )
