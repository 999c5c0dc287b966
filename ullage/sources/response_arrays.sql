SELECT response_id, tag, data_date, lower(retrieval_mode) AS retrieval_mode,
       CASE WHEN json_type(body, '$.Data[0].Samples') = 'ARRAY'
            THEN json_extract(body, '$.Data[0].Samples[*]') END AS samples
FROM (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM sample_payloads
)
