WITH RECURSIVE clipped(tank, pass, capacities) AS (
    SELECT tank, 0, list(100 * kilos / level_pct) FROM tank_readings
    WHERE isfinite(kilos) AND isfinite(level_pct) AND level_pct <> 0 GROUP BY tank
    UNION ALL
    SELECT tank, pass + 1, [c FOR c IN capacities IF abs(c - mean) <= 3 * deviation + 0.001]
    FROM (
        SELECT *, list_avg(capacities) AS mean, list_stddev_pop(capacities) AS deviation
        FROM clipped
    )
    WHERE pass < 10
)
SELECT tank, max(len(capacities)) AS n_readings, arg_min(list_avg(capacities), pass) AS plain_mean,
       min(len(capacities)) AS n_kept, arg_max(list_avg(capacities), pass) AS robust_mean,
       (count(DISTINCT len(capacities)) - 1)::INTEGER AS n_rounds
FROM clipped GROUP BY tank
