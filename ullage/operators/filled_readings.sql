SELECT batch, reading_id, tank, ts,
       ${linear_fill(r.level_pct)} AS level_pct,
       ${linear_fill(r.temperature)} AS temperature,
       ${linear_fill(r.density)} AS density,
       ${linear_fill(r.kilos)} AS kilos,
       gcas,
       last_value(pump IGNORE NULLS) OVER past AS pump,
       ${linear_fill(r.discharge)} AS discharge
FROM ${numbered_series(readings)}
