WITH readings AS (${stored_readings(ts::DATE)})
SELECT tank, event_id, event_type, count(*) AS n_readings,
       min(ts) AS time_first, max(ts) AS time_last,
       avg(level_pct) AS level_mean, min(level_pct) AS level_min, max(level_pct) AS level_max,
       avg(roc) AS roc_mean, min(roc) AS roc_min, max(roc) AS roc_max,
       avg(temperature) AS temp_mean, min(temperature) AS temp_min, max(temperature) AS temp_max,
       avg(kg_per_pct) AS kg_per_pct_mean, 100 * avg(kg_per_pct) AS capacity_mean,
       avg(density) AS density_mean, avg(discharge) AS discharge_mean,
       CASE WHEN ${is_reported} THEN 'reported'
            WHEN max(ts) - min(ts) > INTERVAL 20 MINUTE THEN 'bad_level'
            ELSE 'too_short' END AS verdict
FROM (${labelled_readings}) JOIN (${level_rate_of_change}) USING (reading_id, tank, ts)
WHERE event_type IS NOT NULL
GROUP BY tank, event_id, event_type
