WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY tank) AS n_tags
    FROM (${registry_cells}) WHERE tag IS NOT NULL
), complete AS (
    SELECT tank, signal, data_date, response_id
    FROM tags JOIN (${triage_responses}) USING (tag)
    WHERE retrieval_mode = 'lab' AND is_latest AND NOT refetch
    QUALIFY count(*) OVER (PARTITION BY tank, data_date) = n_tags
), firsts AS (
    SELECT *, CASE WHEN quality IS DISTINCT FROM 0 THEN raw_value END AS masked
    FROM complete JOIN (${decode_sample_payloads}) USING (response_id)
    QUALIFY seq = min(seq) OVER (PARTITION BY tank, signal, data_date, ts)
)
SELECT tank, data_date, ts, ${signal_columns(masked)} FROM firsts GROUP BY tank, data_date, ts
