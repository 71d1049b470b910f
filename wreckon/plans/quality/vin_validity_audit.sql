WITH vins AS (SELECT vin, count(*) AS unit_rows FROM units WHERE vin IS NOT NULL GROUP BY vin),
characters AS (
    SELECT
        vin,
        unit_rows,
        vin[unnest(range(1, 18))] AS letter,
        unnest([8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2]) AS weight
    FROM vins
),
summed AS (
    SELECT
        vin,
        unit_rows,
        sum(weight * CASE
            WHEN letter <= '9' THEN ascii(letter) - ascii('0')
            WHEN letter <= 'H' THEN ascii(letter) - ascii('A') + 1
            WHEN letter <= 'R' THEN ascii(letter) - ascii('J') + 1
            ELSE ascii(letter) - ascii('S') + 2
        END) % 11 AS remainder
    FROM characters
    GROUP BY vin, unit_rows
)
SELECT
    vin,
    CASE
        WHEN vin = '99999999999999999' THEN 'stand_in'
        WHEN length(vin) <> 17 THEN 'length'
        WHEN NOT regexp_full_match(vin, '[0-9A-HJ-NPR-Z]+') THEN 'alphabet'
        WHEN vin[9] <> if(remainder = 10, 'X', remainder::VARCHAR) THEN 'check_digit'
        ELSE 'valid'
    END AS status,
    unit_rows
FROM summed
