WITH points AS (
    SELECT tag, unnest(range(
        TIMESTAMPTZ '2024-01-03', TIMESTAMPTZ '2024-01-10', INTERVAL 2 MINUTE
    )) AS ts
    FROM (SELECT DISTINCT tag FROM tag_samples)
)
${held_points(tag_samples)}
