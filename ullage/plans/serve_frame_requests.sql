WITH asks AS (
    SELECT DISTINCT request_id, unnest(list_distinct(tag_names)) AS tag, start_ts, end_ts,
           interval_ms,
           CASE WHEN lower(retrieval_mode) IN ('rawbytime', 'rawwithgaps') THEN 'raw'
                WHEN lower(retrieval_mode) = 'lab' THEN 'held' ELSE 'linear' END AS kind
    FROM frame_requests
    WHERE retrieval_mode IS NOT NULL AND start_ts <= end_ts
), points AS (
    SELECT request_id, tag, kind,
           unnest(generate_series(start_ts, end_ts, to_milliseconds(interval_ms))) AS ts
    FROM asks WHERE kind <> 'raw' AND interval_ms >= 1000
), texts AS (
    SELECT request_id, tag, ts, raw_value
    FROM asks JOIN tag_samples USING (tag)
    WHERE kind = 'raw' AND quality = 3 AND ts BETWEEN start_ts AND end_ts
    QUALIFY row_number() OVER (
        PARTITION BY request_id, tag, date_trunc('second', ts) ORDER BY ts, sample_id) = 1
    UNION ALL
    SELECT request_id, tag, ts, raw_value FROM (${held_points(tag_samples)}) WHERE kind = 'held'
)
SELECT request_id, tag, date_trunc('second', ts) AS ts, raw_value, ${number(raw_value)} AS number
FROM texts
UNION ALL
SELECT request_id, tag, date_trunc('second', ts), NULL, number
FROM (${interpolated_points}) WHERE kind = 'linear'
