WITH charged AS (
    SELECT DISTINCT
        crash_id,
        unit_nbr,
        trim(regexp_replace(charge_text, '[ \t\r\n]+', ' ', 'g'), ' ') AS tidied
    FROM ${upper_case_charges}
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND tidied <> ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY tidied) AS own_units FROM charged)
SELECT
    a.tidied AS charge_a,
    b.tidied AS charge_b,
    count(*) AS units_both,
    count(*) * (SELECT count(DISTINCT (crash_id, unit_nbr)) FROM charged)
        / (a.own_units * b.own_units) AS lift
FROM counted AS a JOIN counted AS b USING (crash_id, unit_nbr)
WHERE a.tidied < b.tidied
GROUP BY a.tidied, b.tidied, a.own_units, b.own_units
HAVING count(*) >= 3
