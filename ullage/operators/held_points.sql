-- The rows of the table named points, each with its tag's latest sample out of the given table.
SELECT * EXCLUDE (sample_id, sample, held), held.ts AS sample_ts,
       CASE WHEN held.quality IS DISTINCT FROM 0 THEN held.raw_value END AS raw_value,
       held.quality AS quality
FROM (
    SELECT *, last_value(sample IGNORE NULLS) OVER w AS held
    FROM (
        SELECT * FROM points
        UNION ALL BY NAME
        SELECT tag, ts, sample_id, struct_pack(ts, raw_value, quality) AS sample FROM ${argument}
    )
    WINDOW w AS (PARTITION BY tag ORDER BY ts, sample_id NULLS LAST)
)
WHERE sample_id IS NULL
