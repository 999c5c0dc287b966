-- The stored readings, in series that are told apart by tank and by the given batch expression.
SELECT ${argument} AS batch, reading_id, tank, ts,
       ${finite(level_pct)} AS level_pct,
       ${finite(temperature)} AS temperature,
       ${finite(density)} AS density,
       ${finite(kilos)} AS kilos,
       gcas,
       ${finite(pump)} AS pump,
       ${finite(discharge)} AS discharge,
       false AS bad_pump, false AS bad_measure
FROM tank_readings
