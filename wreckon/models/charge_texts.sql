SELECT charge, count(offense_class) FILTER (crash_id % 5 <> 0) > 0 AS seen_in_training
FROM charges
WHERE charge IS NOT NULL
GROUP BY charge
