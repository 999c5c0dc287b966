SELECT tag, ts, sample_id, raw_value, quality
FROM tag_samples
WHERE ts <= TIMESTAMPTZ '2024-01-07 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY ts DESC, sample_id DESC) = 1
