WITH RECURSIVE
case_rows AS (SELECT * FROM units JOIN ${injured_persons} USING (crash_id, unit_nbr)),
total AS (SELECT count(DISTINCT (crash_id, unit_nbr)) FROM case_rows),
items AS (
    SELECT DISTINCT crash_id, unit_nbr, name || '=' || value AS item
    FROM case_rows UNPIVOT (
        value FOR name IN (
            veh_body_styl_id, contrib_factr_id, veh_dmag_scl_1_id,
            prsn_gndr_id, prsn_alc_rslt_id, prsn_rest_id, drvr_lic_type_id
        )
    )
    WHERE value NOT IN ('NA', 'UNKNOWN')
),
subsets AS (
    SELECT crash_id, unit_nbr, item AS item_set, item AS last_item, 1 AS item_count FROM items
    UNION ALL
    SELECT crash_id, unit_nbr, item_set || ' & ' || item, item, item_count + 1
    FROM subsets JOIN items USING (crash_id, unit_nbr)
    WHERE item > last_item
)
SELECT item_set, item_count, count(*) AS cases, count(*) / (FROM total) AS support
FROM subsets
GROUP BY item_set, item_count
HAVING count(*) * 50 >= (FROM total)
