SELECT DISTINCT crash_id, crash_ts, county
FROM crashes JOIN ${male_fatality_crashes} USING (crash_id)
