SELECT tank, ts AS last_seen, lead(ts) OVER (PARTITION BY tank ORDER BY ts) AS resumed_at
FROM (
    SELECT DISTINCT tank, ts FROM tag_samples JOIN (${registry_cells}) USING (tag)
    WHERE signal = 'level' AND quality = 3
)
QUALIFY coalesce(resumed_at, (SELECT max(ts) FROM tag_samples)) - last_seen > INTERVAL 2 HOUR
