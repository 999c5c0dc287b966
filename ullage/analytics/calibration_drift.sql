WITH calibrated AS (
    SELECT tank, make_date(year, month, day_of_month) AS data_date, kg_per_pct_mean
    FROM (${daily_calibration})
)
SELECT d.*, count(p.tank)::INTEGER AS n_prior, avg(p.kg_per_pct_mean) AS baseline,
       d.kg_per_pct_mean / nullif(baseline, 0) AS baseline_ratio,
       d.kg_per_pct_mean / nullif(max(f.factor), 0) AS factor_ratio
FROM calibrated d
LEFT JOIN calibrated p ON p.tank = d.tank AND d.data_date - p.data_date BETWEEN 1 AND 7
LEFT JOIN quantity_factors f ON f.tank = d.tank
GROUP BY d.tank, d.data_date, d.kg_per_pct_mean
