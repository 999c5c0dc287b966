WITH first_readings AS (
    SELECT * FROM (${first_version_readings('2024-01-04')})
    UNION ALL SELECT * FROM (${first_version_readings('2024-01-05')})
    UNION ALL SELECT * FROM (${first_version_readings('2024-01-06')})
    UNION ALL SELECT * FROM (${first_version_readings('2024-01-07')})
    UNION ALL SELECT * FROM (${first_version_readings('2024-01-08')})
    UNION ALL SELECT * FROM (${first_version_readings('2024-01-09')})
    UNION ALL SELECT * FROM (${first_version_readings('2024-01-10')})
)
SELECT run_date, tank, event_id, event_type,
       CASE WHEN a.tank IS NULL THEN 'removed' WHEN b.tank IS NULL THEN 'added'
            ELSE 'kept' END AS status,
       b.quantity AS quantity_before, a.quantity AS quantity_after,
       b.minutes AS minutes_before, a.minutes AS minutes_after
FROM (${nightly_events(first_readings)}) b
FULL JOIN (${backfill_daily_reports}) a USING (run_date, tank, event_id, event_type)
