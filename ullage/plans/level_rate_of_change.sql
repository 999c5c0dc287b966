WITH readings AS (${stored_readings(ts::DATE)}), steps AS (
    SELECT *, lag(level_pct) OVER past AS earlier, 100 * (level_pct - earlier) AS step
    FROM ${numbered_series(readings)}
), started AS (
    SELECT batch, reading_id, tank, ts,
           CASE WHEN row_no = 1 THEN lead(earlier) OVER w ELSE earlier END AS earlier,
           CASE WHEN row_no = 1 THEN lead(step) OVER w ELSE step END AS step
    FROM steps WINDOW w AS (PARTITION BY batch, tank ORDER BY row_no)
), filled AS (
    SELECT *, ${linear_fill(earlier)} AS prev_level, ${linear_fill(step)} AS roc
    FROM ${numbered_series(started)}
)
SELECT reading_id, tank, ts, prev_level, roc,
       lag(roc) OVER (PARTITION BY batch, tank ORDER BY row_no) AS prev_roc
FROM filled
