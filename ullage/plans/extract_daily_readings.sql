WITH reading_times AS (
    SELECT tank, unnest(range(
        TIMESTAMPTZ '2024-01-07', TIMESTAMPTZ '2024-01-08', INTERVAL 2 MINUTE
    )) AS ts
    FROM (${tank_lines(tag_registry)})
)
SELECT tank, ts, (row_number() OVER (PARTITION BY tank ORDER BY ts) - 1)::INTEGER AS seq,
       * EXCLUDE (tank, ts)
FROM (${held_readings(tag_samples)})
