WITH seats AS (
    SELECT tank, row_number() OVER (ORDER BY line_no) - 1 AS seat FROM (${tank_lines(tank_config)})
), firsts AS (
    SELECT seat // 4 AS sheet_no, ts, level_pct, temperature, density, kilos, gcas, pump, discharge,
           seat % 4 AS slot
    FROM (${stored_readings(NULL)}) JOIN seats USING (tank)
    QUALIFY reading_id = min(reading_id) OVER (PARTITION BY tank, ts)
)
SELECT * EXCLUDE (slot)
FROM (FROM firsts WHERE slot = 0)
    a(sheet_no, ts, level_a, temperature_a, density_a, kilos_a, gcas_a, pump_a, discharge_a)
FULL JOIN (FROM firsts WHERE slot = 1)
    b(sheet_no, ts, level_b, temperature_b, density_b, kilos_b, gcas_b, pump_b, discharge_b)
    USING (sheet_no, ts)
FULL JOIN (FROM firsts WHERE slot = 2)
    c(sheet_no, ts, level_c, temperature_c, density_c, kilos_c, gcas_c, pump_c, discharge_c)
    USING (sheet_no, ts)
FULL JOIN (FROM firsts WHERE slot = 3)
    d(sheet_no, ts, level_d, temperature_d, density_d, kilos_d, gcas_d, pump_d, discharge_d)
    USING (sheet_no, ts)
