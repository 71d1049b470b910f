SELECT
    feed,
    file_name,
    try_cast(fields[1] AS BIGINT) AS crash_id,
    if(feed = 'damages', NULL, try_cast(fields[2] AS INT)) AS unit_nbr,
    if(feed = 'damages', fields[2:], fields[3:]) AS texts
FROM ${split_delivery_lines}
WHERE reason IS NULL
