WITH entries AS (
    SELECT *
    FROM (SELECT DISTINCT crash_id, unit_nbr, veh_body_styl_id FROM units)
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY crash_id) = 2
),
hurt AS (SELECT DISTINCT crash_id, unit_nbr FROM ${injured_persons})
SELECT
    own.veh_body_styl_id AS own_style,
    other.veh_body_styl_id AS other_style,
    count(*) AS cases,
    count(hurt.crash_id) AS injury_cases,
    injury_cases / cases AS injury_rate
FROM entries AS own
JOIN entries AS other ON own.crash_id = other.crash_id AND own.unit_nbr <> other.unit_nbr
LEFT JOIN hurt ON hurt.crash_id = own.crash_id AND hurt.unit_nbr = own.unit_nbr
GROUP BY own_style, other_style
