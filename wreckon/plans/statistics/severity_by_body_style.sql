SELECT
    veh_body_styl_id,
    count(*) FILTER (prsn_injry_sev_id = 'KILLED') AS killed,
    count(*) FILTER (prsn_injry_sev_id = 'INCAPACITATING INJURY') AS incapacitating,
    count(*) FILTER (prsn_injry_sev_id = 'NON-INCAPACITATING INJURY') AS non_incapacitating,
    count(*) FILTER (prsn_injry_sev_id = 'POSSIBLE INJURY') AS possible,
    count(*) FILTER (prsn_injry_sev_id = 'NOT INJURED') AS not_injured,
    count(*) - killed - incapacitating - non_incapacitating - possible - not_injured AS unclear,
    count(*) AS persons
FROM (SELECT DISTINCT * FROM primary_person)
JOIN (SELECT DISTINCT crash_id, unit_nbr, veh_body_styl_id FROM units) USING (crash_id, unit_nbr)
GROUP BY veh_body_styl_id
