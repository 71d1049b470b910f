SELECT DISTINCT * FROM units ANTI JOIN unit_amendments USING (crash_id, unit_nbr)
UNION ALL BY NAME
SELECT * EXCLUDE (amendment_id, change_type, amended_ts, received_ts)
FROM unit_amendments
QUALIFY change_type <> 'DELETE' AND 1 = row_number() OVER (
    PARTITION BY crash_id, unit_nbr ORDER BY amended_ts DESC, amendment_id DESC
)
