-- The readings of the given run date, from the samples that had arrived by 02:00.
WITH reading_times AS (
    SELECT tank, unnest(range(TIMESTAMPTZ ${argument} - INTERVAL 1 DAY, TIMESTAMPTZ ${argument},
                              INTERVAL 2 MINUTE)) AS ts
    FROM (${tank_lines(tag_registry)})
), arrived AS (
    SELECT * FROM tag_samples WHERE received_at < TIMESTAMPTZ ${argument} + INTERVAL 2 HOUR
)
${held_readings(arrived)}
