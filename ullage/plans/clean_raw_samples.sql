SELECT tag, date_trunc('second', s.ts) AS ts, sample_id, raw_value, ${number(raw_value)} AS number
FROM tag_samples s
WHERE quality = 3
QUALIFY row_number() OVER (
    PARTITION BY tag, date_trunc('second', s.ts) ORDER BY s.ts, sample_id
) = 1
