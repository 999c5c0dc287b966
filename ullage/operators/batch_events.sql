-- The event report of each batch of the table named readings.
WITH phases AS (
    SELECT batch, tank, event_id, event_type, min(ts) AS time_first, max(ts) AS time_last,
           avg(level_pct) AS level_mean, min(level_pct) AS level_min, max(level_pct) AS level_max,
           avg(temperature) AS temp_mean, min(temperature) AS temp_min,
           max(temperature) AS temp_max, avg(discharge) AS discharge_pump_pct,
           avg(kg_per_pct) AS k, max(series_kg_per_pct) AS series_k,
           (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS length,
           max(level_pct) - min(level_pct) AS span,
           (max(level_pct) - min(level_pct)) * avg(density) * avg(kg_per_pct) / 1000 AS mass
    FROM (${labelled_readings})
    WHERE event_type IS NOT NULL
    GROUP BY batch, tank, event_id, event_type
    HAVING ${is_reported}
), skipped AS (
    SELECT batch, tank FROM readings JOIN (${tank_lines(tank_config)}) USING (tank)
    WHERE bad_measure OR (bad_pump AND extra_pumps IS NULL)
)
SELECT batch, event_id,
       CASE WHEN length >= 3600 THEN floor(length / 3600)::BIGINT || ' hours' ELSE '' END
           || ' ' || floor(length / 60)::BIGINT % 60 || ' minutes' AS duration_label,
       time_first, time_last, level_mean, level_min, level_max, temp_mean, temp_min, temp_max,
       length AS seconds,
       k / 10 AS total_volume,
       span * series_k / (length / 60) / 1000 AS rate_approx,
       length / 60 AS minutes,
       length / 3600 AS hours,
       CASE WHEN factor IS NULL THEN mass ELSE span * factor / 1000 END AS quantity,
       mass / (length / 3600) AS rate_per_hour,
       mass / (length / 60) AS rate_per_minute,
       event_type, tank, discharge_pump_pct,
       coalesce(CASE WHEN event_type = 'Unloading' THEN quantity / 79 END, 0) AS railcars,
       strftime(event_id::DATE, '%U') AS week,
       'Lima' AS site,
       1702 AS plant_code
FROM phases ANTI JOIN skipped USING (batch, tank) LEFT JOIN quantity_factors USING (tank)
