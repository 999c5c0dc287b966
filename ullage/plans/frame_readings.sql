WITH text_readings AS (
    SELECT frame_id AS batch, line_no AS reading_id, ts,
           unnest(['a', 'b', 'c', 'd']) AS tank,
           unnest([level_a, level_b, level_c, level_d]) AS level_pct,
           unnest([temperature_a, temperature_b, temperature_c, temperature_d]) AS temperature,
           unnest([density_a, density_b, density_c, density_d]) AS density,
           unnest([kilos_a, kilos_b, kilos_c, kilos_d]) AS kilos,
           unnest([gcas_a, gcas_b, gcas_c, gcas_d]) AS gcas,
           unnest([pump_a, pump_b, pump_c, pump_d]) AS pump,
           unnest([discharge_a, NULL, discharge_c, NULL]) AS discharge
    FROM wide_readings WHERE ts IS NOT NULL
)
${cast_readings(text_readings)}
