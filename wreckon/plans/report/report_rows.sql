SELECT 1 AS analysis, crash_id::VARCHAR AS value_1, NULL::VARCHAR AS value_2
FROM ${male_fatality_crashes}
UNION ALL SELECT 2, vin, NULL FROM ${two_wheeler_vins}
UNION ALL SELECT 3, drvr_lic_state_id, count::VARCHAR FROM ${top_state_female_crashes}
UNION ALL SELECT 4, veh_make_id, NULL FROM ${injury_makes_rank_5_to_15}
UNION ALL SELECT 5, veh_body_styl_id, prsn_ethnicity_id FROM ${top_ethnicity_per_body_style}
UNION ALL SELECT 6, drvr_zip, crash_count::VARCHAR FROM ${top_alcohol_zips}
UNION ALL SELECT 7, crash_id::VARCHAR, NULL FROM ${insured_heavy_damage_crashes}
UNION ALL SELECT 8, veh_make_id, NULL FROM ${top_speeding_makes}
