-- The given text readings as numbers.
SELECT batch, reading_id, tank, ts,
       ${number(t.level_pct)} AS level_pct,
       ${number(t.temperature)} AS temperature,
       ${number(t.density)} AS density,
       ${number(t.kilos)} AS kilos,
       gcas,
       ${number(t.pump)} AS pump,
       ${number(t.discharge)} AS discharge,
       ${is_bad_text(t.pump)} AS bad_pump,
       ${is_bad_text(t.level_pct)} OR ${is_bad_text(t.temperature)} OR ${is_bad_text(t.density)}
           OR ${is_bad_text(t.kilos)} OR ${is_bad_text(t.discharge)} AS bad_measure
FROM ${argument} t
