WITH codes AS (
    SELECT tank, ts, trim(raw_value, ' ') AS material,
           row_number() OVER (PARTITION BY tank ORDER BY ts)
               - row_number() OVER (PARTITION BY tank, material ORDER BY ts) AS run
    FROM (${clean_raw_samples}) JOIN (${registry_cells}) USING (tag)
    WHERE signal = 'gcas' AND NOT ${is_missing(raw_value)}
)
SELECT tank, min(ts) AS valid_from, lead(min(ts)) OVER w AS valid_to, material,
       lag(material) OVER w AS previous_material, count(*) AS n_samples
FROM codes GROUP BY tank, material, run
WINDOW w AS (PARTITION BY tank ORDER BY min(ts))
