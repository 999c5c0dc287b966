-- The rows of the table named points, each with the number of its tag at its ts.
WITH usable AS (
    SELECT tag, ts, ${number(raw_value)} AS y, epoch_us(ts) AS x
    FROM tag_samples
    WHERE quality = 3 AND y IS NOT NULL
    QUALIFY sample_id = max(sample_id) OVER (PARTITION BY tag, ts)
), neighboured AS (
    SELECT *, last_value(x IGNORE NULLS) OVER past AS x0,
           last_value(y IGNORE NULLS) OVER past AS y0,
           lead(x IGNORE NULLS) OVER past AS x1, lead(y IGNORE NULLS) OVER past AS y1
    FROM (SELECT * FROM points UNION ALL BY NAME SELECT * FROM usable)
    WINDOW past AS (PARTITION BY tag ORDER BY ts, x NULLS LAST)
)
SELECT * EXCLUDE (x, y, x0, y0, x1, y1),
       coalesce(y0 + (y1 - y0) * (epoch_us(ts) - x0) / (x1 - x0), y0) AS number
FROM neighboured WHERE x IS NULL
