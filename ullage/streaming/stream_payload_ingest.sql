SELECT s.tag, retrieval_mode, ts,
       CASE WHEN quality IS DISTINCT FROM 0 THEN raw_value END AS raw_value, response_id
FROM (${decode_sample_payloads}) s JOIN (${triage_responses}) USING (response_id)
WHERE status = 'ok' AND (retrieval_mode = 'lab' OR quality = 3)
QUALIFY row_number() OVER (
    PARTITION BY s.tag, retrieval_mode, ts ORDER BY response_id DESC, seq
) = 1
