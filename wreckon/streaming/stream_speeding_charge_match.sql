SELECT DISTINCT
    crash_id,
    unit_nbr,
    filed_ts,
    county,
    ((epoch_us(filed_ts) - epoch_us(crash_ts)) // 3600000000)::INT AS hours_to_file
FROM ${speeding_charges} JOIN crashes USING (crash_id)
WHERE filed_ts BETWEEN crash_ts AND crash_ts + INTERVAL 720 HOUR
