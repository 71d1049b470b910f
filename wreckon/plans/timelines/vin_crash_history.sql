SELECT
    *,
    row_number() OVER in_order AS crash_seq,
    lag(crash_id) OVER in_order AS previous_crash_id,
    (crash_ts::DATE - lag(crash_ts::DATE) OVER in_order)::INT AS days_since_previous
FROM (
    SELECT DISTINCT vin, crash_id, crash_ts
    FROM units JOIN crashes USING (crash_id)
    WHERE vin IS NOT NULL AND crash_ts IS NOT NULL
)
WINDOW in_order AS (PARTITION BY vin ORDER BY crash_ts, crash_id)
