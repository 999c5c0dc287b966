SELECT tank, gcas AS material, count(*) AS n_readings, max(slope) AS kg_per_pct,
       max(intercept) AS heel_kg,
       sqrt(avg((kilos - intercept - slope * level_pct) ** 2)) AS rmse_kg,
       max(factor) AS factor
FROM (
    SELECT *, regr_slope(kilos, level_pct) OVER w AS slope,
           regr_intercept(kilos, level_pct) OVER w AS intercept
    FROM tank_readings
    WHERE gcas IS NOT NULL AND isfinite(kilos) AND level_pct > 0 AND level_pct <= 100
    WINDOW w AS (PARTITION BY tank, gcas)
) LEFT JOIN quantity_factors USING (tank)
GROUP BY tank, gcas
HAVING count(*) >= 30 AND count(DISTINCT level_pct) > 1
