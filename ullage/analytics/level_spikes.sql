SELECT reading_id, tank, ts, level_pct, median(level_pct) OVER w AS local_median
FROM tank_readings
WHERE isfinite(level_pct)
WINDOW w AS (PARTITION BY tank ORDER BY ts, reading_id ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
QUALIFY count(*) OVER w = 7 AND round(abs(level_pct - local_median), 6) > 10
