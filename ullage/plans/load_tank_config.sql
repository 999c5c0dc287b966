WITH sheet AS (SELECT line_no, nullif(COLUMNS(* EXCLUDE (line_no)), '') FROM tank_config)
SELECT tank, row_number() OVER (ORDER BY line_no) AS tank_position,
       coalesce(string_split(extra_pumps, ', '), []) AS extra_pumps, factor
FROM (${tank_lines(sheet)}) LEFT JOIN quantity_factors USING (tank)
