-- The text readings at the tanks and times of reading_times, from the given samples.
SELECT tank, ts, ${signal_columns(raw_value)}
FROM (
    WITH points AS (SELECT * FROM reading_times JOIN (${registry_cells}) USING (tank))
    ${held_points(${argument})}
)
GROUP BY tank, ts
