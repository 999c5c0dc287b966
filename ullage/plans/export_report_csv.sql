SELECT event_id::DATE + 1 AS run_date,
       row_number() OVER (PARTITION BY event_id::DATE ORDER BY line_no, event_type, event_id)
           AS row_no,
       r.*
FROM (${tank_event_report}) r JOIN (${tank_lines(tank_config)}) USING (tank)
