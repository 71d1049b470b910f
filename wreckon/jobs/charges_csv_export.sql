SELECT
    crash_id,
    unit_nbr,
    nullif(regexp_replace(charge, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS charge,
    filed_ts,
    nullif(regexp_replace(offense_class, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS offense_class
FROM (SELECT DISTINCT * FROM charges)
