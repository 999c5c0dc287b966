SELECT tank, signal, ts, sample_id, raw_value
FROM tag_samples JOIN (${registry_cells}) USING (tag)
WHERE quality = 3 AND NOT ${is_missing(raw_value)}
QUALIFY row_number() OVER (PARTITION BY tank, signal ORDER BY ts DESC, sample_id DESC) = 1
