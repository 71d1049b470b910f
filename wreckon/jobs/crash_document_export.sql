WITH
unit_level AS (
    SELECT
        crash_id,
        unit_nbr,
        'unit' AS kind,
        concat(*COLUMNS('^(veh.*_id|vin|fin.*|con.*)$')) AS text
    FROM (SELECT DISTINCT * FROM units)
    UNION ALL
    SELECT crash_id, unit_nbr, 'person', concat(*COLUMNS('^(prsn.*_id|drvr.*)$'))
    FROM (SELECT DISTINCT * FROM primary_person)
    UNION ALL
    SELECT crash_id, unit_nbr, 'charge', concat(charge, offense_class)
    FROM (SELECT DISTINCT * FROM charges)
),
entries AS (
    SELECT
        crash_id,
        row_number() OVER (PARTITION BY crash_id ORDER BY unit_nbr NULLS FIRST) AS entry_nbr,
        unit_nbr,
        count(*) FILTER (kind = 'unit') AS unit_rows,
        count(*) FILTER (kind = 'person') AS person_rows,
        count(*) FILTER (kind = 'charge') AS charge_rows,
        sum(length(text))::BIGINT AS text_chars
    FROM unit_level
    GROUP BY crash_id, unit_nbr
),
notes AS (SELECT crash_id, count(*) AS notes FROM (SELECT DISTINCT * FROM damages) GROUP BY ALL),
times AS (SELECT DISTINCT crash_id, crash_ts FROM crashes)
SELECT
    crash_id,
    coalesce(entry_nbr, 0)::INTEGER AS entry_nbr,
    unit_nbr,
    coalesce(COLUMNS('_rows|text_chars'), 0),
    crash_ts,
    coalesce(notes, 0) AS damage_rows
FROM entries FULL JOIN notes USING (crash_id) FULL JOIN times USING (crash_id)
WHERE crash_id IS NOT NULL
