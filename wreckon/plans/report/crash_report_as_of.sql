WITH
known AS (
    SELECT DISTINCT crash_id, edition
    FROM crashes,
        unnest([DATE '2022-12-31', DATE '2024-06-30', DATE '2025-12-31']) AS days (edition)
    WHERE reported_ts::DATE <= edition
),
amendments AS (FROM unit_amendments JOIN known USING (crash_id) WHERE received_ts::DATE <= edition),
dated_persons AS (FROM primary_person JOIN known USING (crash_id)),
dated_units AS (
    SELECT DISTINCT *
    FROM units JOIN known USING (crash_id) ANTI JOIN amendments USING (edition, crash_id, unit_nbr)
    UNION ALL BY NAME
    FROM amendments
    QUALIFY change_type <> 'DELETE' AND 1 = row_number() OVER (
        PARTITION BY edition, crash_id, unit_nbr ORDER BY amended_ts DESC, amendment_id DESC
    )
),
dated_charges AS (
    FROM charges JOIN known USING (crash_id) WHERE filed_ts IS NULL OR filed_ts::DATE <= edition
)
SELECT edition AS as_of_date, analysis, value_1, value_2 FROM ${report_rows_by_edition}
