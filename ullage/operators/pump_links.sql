SELECT DISTINCT tank, unnest(string_split(extra_pumps, ', ')) AS pump_tank
FROM (${tank_lines(tank_config)})
