SELECT count(damaged_property) AS notes
FROM (SELECT DISTINCT * FROM damages)
