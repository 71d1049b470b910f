WITH files AS (
    SELECT feed, file_name, min(received_ts) AS arrived_ts
    FROM delivery_lines
    WHERE feed IN ('primary_person', 'units', 'charges', 'damages')
    GROUP BY feed, file_name
),
numbered AS (
    SELECT
        feed,
        file_name,
        row_number() OVER (
            PARTITION BY feed, crash_id, unit_nbr, texts ORDER BY arrived_ts, file_name
        ) AS copy_nbr
    FROM ${good_delivery_lines} JOIN files USING (feed, file_name)
)
SELECT feed, file_name, count(copy_nbr) AS good_lines, count(*) FILTER (copy_nbr = 1) AS new_rows
FROM files LEFT JOIN numbered USING (feed, file_name)
GROUP BY feed, file_name
