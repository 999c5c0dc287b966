SELECT response_id, seq::INTEGER AS seq, tag,
       CASE WHEN regexp_full_match(sample ->> 'TimeStamp',
                 '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN date_trunc('second', TRY_CAST(sample ->> 'TimeStamp' AS TIMESTAMPTZ)) END AS ts,
       sample ->> 'Value' AS raw_value,
       CASE WHEN json_type(sample, '$.Quality') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(sample ->> 'Quality' AS INTEGER) END AS quality
FROM (
    SELECT response_id, tag, unnest(range(len(samples))) AS seq, unnest(samples) AS sample
    FROM (${response_arrays})
)
