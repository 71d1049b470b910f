SELECT a.vin, b.vin AS other, count(*) AS shared
FROM ${vehicle_involvements} AS a JOIN ${vehicle_involvements} AS b USING (crash_id)
WHERE a.vin <> b.vin
GROUP BY ALL
