WITH readings AS (${frame_readings}),
     tank_config(line_no, tank, extra_pumps) AS (
         VALUES (1, 'a', NULL), (2, 'b', 'c'), (3, 'c', NULL), (4, 'd', NULL)),
     quantity_factors(tank, factor) AS (VALUES ('d', 1500::DOUBLE))
SELECT batch AS frame_id, * EXCLUDE (batch) FROM (${batch_events})
