SELECT 'SPEED' AS keyword, charge AS matched_text, count(*) AS row_count
FROM (SELECT DISTINCT * FROM ${speeding_charges})
GROUP BY charge
UNION ALL
SELECT 'NO DAMAGE', damaged_property, count(*)
FROM (SELECT DISTINCT * FROM damages)
WHERE contains(upper(damaged_property), 'NO DAMAGE')
GROUP BY damaged_property
