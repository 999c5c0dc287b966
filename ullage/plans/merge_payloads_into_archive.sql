WITH fetched AS (
    SELECT s.tag, ts, raw_value
    FROM (${decode_sample_payloads}) s JOIN (${triage_responses}) USING (response_id)
    WHERE retrieval_mode IN ('rawbytime', 'rawwithgaps') AND status = 'ok' AND quality = 3
    QUALIFY row_number() OVER (PARTITION BY s.tag, ts ORDER BY response_id DESC, seq) = 1
)
SELECT tag, ts,
       CASE WHEN f.tag IS NULL THEN c.raw_value ELSE f.raw_value END AS raw_value,
       CASE WHEN c.tag IS NULL THEN 'inserted'
            WHEN f.tag IS NOT NULL AND f.raw_value IS DISTINCT FROM c.raw_value THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (${clean_raw_samples}) c FULL JOIN fetched f USING (tag, ts)
