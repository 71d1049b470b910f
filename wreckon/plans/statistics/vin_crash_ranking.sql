SELECT
    vin,
    count(DISTINCT crash_id) AS crash_count,
    dense_rank() OVER (ORDER BY count(DISTINCT crash_id) DESC)::INT AS crash_rank
FROM units
WHERE vin IS NOT NULL
GROUP BY vin
