WITH extracted AS (${extract_daily_readings})
SELECT * EXCLUDE (run_date) FROM (${nightly_events(extracted)})
