WITH RECURSIVE
dense AS (
    SELECT
        floor(east_m / 100)::INT AS x,
        floor(north_m / 100)::INT AS y,
        count(DISTINCT crash_id) AS size
    FROM crashes
    WHERE east_m IS NOT NULL AND north_m IS NOT NULL AND (east_m <> 0 OR north_m <> 0)
    GROUP BY ALL
    HAVING size >= 3
),
reach AS (
    SELECT [x, y] AS origin, x, y FROM dense
    UNION
    SELECT origin, dense.x, dense.y
    FROM reach
    JOIN dense
        ON dense.x BETWEEN reach.x - 1 AND reach.x + 1
        AND dense.y BETWEEN reach.y - 1 AND reach.y + 1
),
labelled AS (SELECT x, y, min(origin) AS first_cell FROM reach GROUP BY x, y)
SELECT
    first_cell[1] AS cell_east,
    first_cell[2] AS cell_north,
    count(*) AS cells,
    sum(size)::BIGINT AS crashes,
    max(size) AS peak_crashes
FROM labelled JOIN dense USING (x, y)
GROUP BY first_cell
