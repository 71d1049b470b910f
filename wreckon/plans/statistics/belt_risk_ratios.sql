WITH judged AS (
    SELECT *, true AS hurt FROM ${injured_persons}
    UNION
    SELECT *, false FROM primary_person WHERE prsn_injry_sev_id = 'NOT INJURED'
),
vehicles AS (SELECT DISTINCT crash_id, unit_nbr, veh_body_styl_id, veh_dmag_scl_1_id FROM units),
strata AS (
    SELECT
        veh_body_styl_id,
        count(*) FILTER (prsn_rest_id = 'NONE') AS exposed,
        count(*) FILTER (prsn_rest_id = 'BELTED') AS protected,
        count(*) FILTER (prsn_rest_id = 'NONE' AND hurt) AS exposed_hurt,
        count(*) FILTER (prsn_rest_id = 'BELTED' AND hurt) AS protected_hurt,
        count(*) AS size
    FROM judged JOIN vehicles USING (crash_id, unit_nbr)
    WHERE prsn_rest_id IN ('NONE', 'BELTED')
    GROUP BY veh_body_styl_id, veh_dmag_scl_1_id
)
SELECT
    veh_body_styl_id,
    sum(exposed)::BIGINT AS unbelted,
    sum(protected)::BIGINT AS belted,
    sum(exposed_hurt)::BIGINT AS unbelted_hurt,
    sum(protected_hurt)::BIGINT AS belted_hurt,
    sum(exposed_hurt * protected / size)
        / nullif(sum(protected_hurt * exposed / size), 0) AS adjusted_ratio,
    unbelted_hurt * belted / nullif(belted_hurt * unbelted, 0) AS crude_ratio
FROM strata
GROUP BY veh_body_styl_id
