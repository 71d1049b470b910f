SELECT charge, offense_class, crash_id % 5 = 0 AS held_out
FROM (SELECT DISTINCT * FROM charges)
WHERE crash_id IS NOT NULL AND charge IS NOT NULL AND offense_class IS NOT NULL
