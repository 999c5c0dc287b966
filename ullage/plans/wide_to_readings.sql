SELECT reading_id AS line_no, batch AS frame_id, tank, ts,
       level_pct, temperature, density, kilos, gcas, pump, discharge,
       bad_pump OR bad_measure AS bad_text
FROM (${frame_readings})
