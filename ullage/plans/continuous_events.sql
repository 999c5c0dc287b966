WITH readings AS (${stored_readings('history')})
SELECT * EXCLUDE (batch) FROM (${batch_events})
