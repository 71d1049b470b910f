WITH raw AS (
    SELECT
        *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces
    FROM delivery_lines
    WHERE line_nbr <> 1 AND line_text <> ''
),
feeds (feed, names) AS (
    VALUES
        ('primary_person', [
            'crash_id', 'unit_nbr', 'prsn_injry_sev_id', 'prsn_gndr_id', 'drvr_lic_state_id',
            'prsn_ethnicity_id', 'prsn_alc_rslt_id', 'drvr_zip', 'drvr_lic_type_id'
        ]),
        ('units', [
            'crash_id', 'unit_nbr', 'veh_body_styl_id', 'vin', 'veh_make_id', 'veh_dmag_scl_1_id',
            'veh_dmag_scl_2_id', 'fin_resp_type_id', 'veh_lic_state_id', 'veh_color_id'
        ]),
        ('charges', ['crash_id', 'unit_nbr', 'charge']),
        ('damages', ['crash_id', 'damaged_property'])
)
SELECT
    * EXCLUDE pieces,
    [
        nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '')
        FOR piece IN pieces
    ] AS fields,
    CASE
        WHEN NOT well_quoted THEN 'quoting'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'crash_id'
        WHEN feed <> 'damages' AND NOT regexp_full_match(fields[2], '[0-9]{1,9}') THEN 'unit_nbr'
    END AS reason
FROM raw JOIN feeds USING (feed)
