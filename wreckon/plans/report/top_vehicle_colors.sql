SELECT
    veh_color_id,
    count(*) AS unit_rows,
    row_number() OVER (ORDER BY count(*) DESC, veh_color_id)::INT AS place
FROM (SELECT DISTINCT * FROM units)
WHERE veh_color_id <> 'NA'
GROUP BY veh_color_id
QUALIFY place <= 10
