WITH extracted AS (${period_readings})
SELECT * FROM (${nightly_events(extracted)})
