WITH reading_times AS (
    SELECT tank, unnest(range(
        TIMESTAMPTZ '2024-01-03', TIMESTAMPTZ '2024-01-10', INTERVAL 2 MINUTE
    )) AS ts
    FROM (${tank_lines(tag_registry)})
)
${held_readings(tag_samples)}
