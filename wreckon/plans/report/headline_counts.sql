SELECT
    (SELECT count(*) FROM ${male_fatality_crashes}) AS male_fatality_crashes,
    (SELECT count(*) FROM ${two_wheeler_vins}) AS two_wheeler_vins,
    (SELECT count(*) FROM ${insured_heavy_damage_crashes}) AS insured_heavy_damage_crashes
