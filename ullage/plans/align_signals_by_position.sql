WITH usable AS (
    SELECT tank, signal, data_date, response_id,
           list_position(['temperature', 'level', 'pump', 'density', 'kilos', 'gcas'], signal)
               AS place,
           place = min(place) OVER (PARTITION BY tank, data_date) AS is_first,
           place = max(place) OVER (PARTITION BY tank, data_date) AS is_last
    FROM (${registry_cells}) JOIN (${triage_responses}) USING (tag)
    WHERE retrieval_mode = 'lab' AND is_latest AND status = 'ok'
)
SELECT tank, data_date, seq, max(s.ts) FILTER (is_last) AS ts,
       ${signal_columns(CASE WHEN quality IS DISTINCT FROM 0 THEN raw_value END)},
       count(DISTINCT s.ts) > 1 AS misaligned
FROM usable JOIN (${decode_sample_payloads}) s USING (response_id)
GROUP BY tank, data_date, seq
HAVING bool_or(is_first)
