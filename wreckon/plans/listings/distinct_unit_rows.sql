SELECT *, count(*) AS copies
FROM units
GROUP BY ALL
