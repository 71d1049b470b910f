WITH sightings AS (
    SELECT unnest([strftime(crash_ts, '%Y-%m'), strftime(crash_ts, '%Y'), 'ALL']) AS period, vin
    FROM units JOIN crashes USING (crash_id)
    WHERE vin IS NOT NULL AND crash_ts IS NOT NULL
)
SELECT period, count(DISTINCT vin) AS vins
FROM sightings
GROUP BY period
