WITH points AS (
    SELECT tag, data_date, ts, CASE WHEN quality IS DISTINCT FROM 0 THEN raw_value END AS fetched
    FROM (${triage_responses}) JOIN (${decode_sample_payloads}) USING (response_id, tag)
    WHERE retrieval_mode = 'lab' AND is_latest AND status = 'ok'
), compared AS (
    SELECT tag, data_date, ts,
           (fetched = raw_value
            OR (${is_missing(fetched)}) AND (${is_missing(raw_value)})
            OR ${number(fetched)} = ${number(raw_value)}) IS NOT TRUE AS differs
    FROM (${held_points(tag_samples)})
)
SELECT tag, data_date, count(*) AS n_points, count(*) FILTER (differs) AS n_mismatches,
       min(ts) FILTER (differs) AS first_mismatch_at, max(ts) FILTER (differs) AS last_mismatch_at
FROM compared GROUP BY tag, data_date
