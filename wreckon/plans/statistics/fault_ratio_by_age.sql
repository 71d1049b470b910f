WITH verdicts AS (
    SELECT
        crash_id,
        unit_nbr,
        CASE
            WHEN bool_or(contrib_factr_id NOT IN ('NA', 'UNKNOWN')) THEN true
            WHEN bool_or(contrib_factr_id = 'NA') THEN false
        END AS at_fault
    FROM units
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
    GROUP BY crash_id, unit_nbr
),
clear_cut AS (
    SELECT *
    FROM verdicts
    QUALIFY list_sort(list(at_fault) OVER (PARTITION BY crash_id)) = [false, true]
),
motorists AS (
    SELECT DISTINCT
        crash_id,
        unit_nbr,
        prsn_gndr_id,
        if(prsn_age BETWEEN 0 AND 998, prsn_age // 10 * 10, NULL) AS age_from
    FROM primary_person
    WHERE prsn_nbr = 1
)
SELECT
    prsn_gndr_id,
    age_from,
    count(*) FILTER (at_fault) AS blamed,
    count(*) FILTER (NOT at_fault) AS blameless,
    blamed / nullif(blameless, 0) AS fault_ratio
FROM motorists JOIN clear_cut USING (crash_id, unit_nbr)
GROUP BY prsn_gndr_id, age_from
