WITH faults AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY tank ORDER BY ts) > INTERVAL 20 MINUTE AS after_pause
    FROM tank_readings WHERE isfinite(level_pct) AND level_pct NOT BETWEEN 0 AND 100
)
SELECT tank, min(ts) AS time_first, max(ts) AS time_last, count(*) AS n_faults,
       min(level_pct) AS level_min, max(level_pct) AS level_max
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY tank ORDER BY ts) AS episode
    FROM faults
)
GROUP BY tank, episode
