WITH counts AS (
    SELECT response_id, count(*) FILTER (quality = 3) AS good, count(*) - count(ts) AS untimed
    FROM (${decode_sample_payloads}) GROUP BY response_id
)
SELECT response_id, tag, data_date, retrieval_mode,
       CASE WHEN samples IS NULL THEN 'malformed' WHEN len(samples) = 0 THEN 'empty'
            WHEN untimed > 0 THEN 'bad_time' ELSE 'ok' END AS status,
       len(samples)::INTEGER AS n_samples,
       CASE WHEN samples IS NOT NULL THEN coalesce(good, 0)::INTEGER END AS n_good,
       response_id = max(response_id) OVER (PARTITION BY tag, data_date, retrieval_mode)
           AS is_latest,
       is_latest AND status IN ('malformed', 'bad_time') AS refetch
FROM (${response_arrays}) LEFT JOIN counts USING (response_id)
