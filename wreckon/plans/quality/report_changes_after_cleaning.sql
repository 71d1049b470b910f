WITH
as_entered AS MATERIALIZED ${report_rows},
tidy_units AS MATERIALIZED (
    SELECT
        crash_id,
        unit_nbr,
        veh_mod_year,
        upper(replace(trim(COLUMNS(* EXCLUDE (crash_id, unit_nbr, veh_mod_year)), ' '), 'ß', 'ss'))
    FROM units
),
makes AS (WITH units AS (FROM tidy_units) FROM ${make_spelling_map}),
as_cleaned AS MATERIALIZED (
    WITH
    units AS MATERIALIZED (
        SELECT tidy_units.* REPLACE (
            coalesce(usual_make, veh_make_id) AS veh_make_id,
            if(length(vin) = 17 AND vin <> '99999999999999999', vin, NULL) AS vin
        )
        FROM tidy_units LEFT JOIN makes USING (veh_make_id)
    ),
    primary_person AS MATERIALIZED (
        SELECT
            crash_id,
            unit_nbr,
            upper(trim(COLUMNS('sev_id|gndr_id|ethnicity_id|lic_type_id'), ' ')),
            trim(drvr_lic_state_id, ' ') AS drvr_lic_state_id,
            if(trim(prsn_alc_rslt_id, ' ') ILIKE 'positive', 'Positive', NULL) AS prsn_alc_rslt_id,
            lpad(nullif(regexp_extract(trim(drvr_zip, ' '), '^([0-9]{3,5})(-|$)', 1), ''), 5, '0')
                AS drvr_zip
        FROM main.primary_person
    )
    FROM ${report_rows}
)
SELECT *, 'gained' AS change FROM (FROM as_cleaned EXCEPT FROM as_entered)
UNION ALL
SELECT *, 'lost' FROM (FROM as_entered EXCEPT FROM as_cleaned)
