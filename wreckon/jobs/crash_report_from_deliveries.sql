WITH
primary_person AS MATERIALIZED ${stream_person_ingest},
units AS MATERIALIZED ${delivery_units_ingest},
lines AS MATERIALIZED ${good_delivery_lines},
charges AS (SELECT crash_id, unit_nbr, texts[1] AS charge FROM lines WHERE feed = 'charges'),
damages AS (SELECT crash_id, texts[1] AS damaged_property FROM lines WHERE feed = 'damages')
SELECT * FROM ${report_rows}
