SELECT gcas AS material, count(*) AS n_readings, count(DISTINCT tank) AS n_tanks,
       max(slope) AS density_per_degree, max(intercept + 20 * slope) AS density_at_20,
       sqrt(avg((density - intercept - slope * temperature) ** 2)) AS rmse
FROM (
    SELECT *, regr_slope(density, temperature) OVER w AS slope,
           regr_intercept(density, temperature) OVER w AS intercept
    FROM tank_readings
    WHERE gcas IS NOT NULL AND isfinite(density) AND isfinite(temperature)
    WINDOW w AS (PARTITION BY gcas)
)
GROUP BY gcas
HAVING count(*) >= 30 AND count(DISTINCT temperature) > 1
