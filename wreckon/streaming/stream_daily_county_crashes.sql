SELECT
    county,
    crash_ts::DATE AS crash_date,
    count(*) FILTER (reported_ts <= crash_ts + INTERVAL 720 HOUR) AS on_time_crashes,
    count(*) FILTER (reported_ts > crash_ts + INTERVAL 720 HOUR) AS late_crashes
FROM (SELECT DISTINCT * FROM crashes)
WHERE crash_ts IS NOT NULL
GROUP BY ALL
