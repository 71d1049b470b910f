WITH judged AS (
    SELECT
        veh_lic_state_id,
        bool_and(fin_resp_type_id = 'NA') AS is_uninsured,
        count(charges.crash_id) > 0 AS is_charged
    FROM units LEFT JOIN charges USING (crash_id, unit_nbr)
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND fin_resp_type_id IS NOT NULL
    GROUP BY veh_lic_state_id, crash_id, unit_nbr
)
SELECT
    veh_lic_state_id,
    count(*) AS unit_count,
    count(*) FILTER (is_uninsured) AS uninsured,
    count(*) FILTER (is_uninsured AND is_charged) AS uninsured_charged,
    uninsured / unit_count AS uninsured_share
FROM judged
GROUP BY veh_lic_state_id
