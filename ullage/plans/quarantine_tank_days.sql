WITH config AS (${tank_lines(tank_config)}), texts AS (
    SELECT tank, ts, unnest(['level', 'temperature', 'density', 'kilos', 'pump']) AS reason,
           unnest([level_pct, temperature, density, kilos, pump]) AS text
    FROM (${period_readings})
)
SELECT tank, ts::DATE AS data_date, reason, count(*) AS n_bad, min(ts) AS first_ts,
       arg_min(text, ts) AS first_value
FROM texts JOIN config USING (tank)
WHERE ${is_bad_text(text)} AND (reason <> 'pump' OR extra_pumps IS NULL)
GROUP BY ALL
UNION ALL
SELECT tank, DATE '2024-01-03' + unnest(range(7))::INTEGER, 'unregistered', NULL, NULL, NULL
FROM config ANTI JOIN tag_registry USING (tank)
