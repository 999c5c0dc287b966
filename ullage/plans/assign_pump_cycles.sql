WITH readings AS (${stored_readings(ts::DATE)}), filled AS (${filled_readings})
SELECT reading_id, tank, ts, pump, is_start, event_id, event_type FROM (${cycles(filled)})
