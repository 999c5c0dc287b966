WITH readings AS (${stored_readings(ts::DATE)})
SELECT * EXCLUDE (batch) FROM (${combined_pumps})
