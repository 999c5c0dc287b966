SELECT tank, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month,
       day(ts)::INTEGER AS day_of_month,
       avg(k) AS kg_per_pct_mean, min(k) AS kg_per_pct_min, max(k) AS kg_per_pct_max,
       avg(100 * k) AS capacity_mean, min(100 * k) AS capacity_min, max(100 * k) AS capacity_max,
       avg(density) AS density_mean
FROM (SELECT *, kilos / nullif(level_pct, 0) AS k FROM (${fill_reading_gaps}))
SEMI JOIN tank_config USING (tank)
GROUP BY ALL
HAVING count(k) > 0 AND count(density) > 0
