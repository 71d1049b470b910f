SELECT county, list_sort(list(floor((epoch_us(reported_ts) - epoch_us(crash_ts)) / 1e6))) AS seconds
FROM (SELECT DISTINCT * FROM crashes)
WHERE crash_ts IS NOT NULL
GROUP BY county
