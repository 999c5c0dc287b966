WITH reading_times AS (
    SELECT tank, ts FROM (
        SELECT tank, min(s.ts) AS earliest,
               unnest(generate_series(date_trunc('hour', min(s.ts)), max(s.ts), INTERVAL 2 MINUTE))
                   AS ts
        FROM tag_samples s JOIN (${registry_cells}) USING (tag) GROUP BY tank
    ) WHERE ts >= earliest
)
${held_readings(tag_samples)}
