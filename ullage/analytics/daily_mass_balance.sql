WITH stock AS (
    SELECT tank, ts::DATE AS data_date,
           first(kilos ORDER BY ts, reading_id) FILTER (isfinite(kilos)) / 1000 AS opening_tonnes,
           last(kilos ORDER BY ts, reading_id) FILTER (isfinite(kilos)) / 1000 AS closing_tonnes
    FROM tank_readings SEMI JOIN tank_config USING (tank) GROUP BY ALL
)
SELECT s.*,
       coalesce(sum(quantity) FILTER (event_type = 'Unloading'), 0) AS tonnes_in,
       coalesce(sum(quantity) FILTER (event_type = 'Discharge'), 0) AS tonnes_out,
       closing_tonnes - opening_tonnes - tonnes_in + tonnes_out AS imbalance
FROM stock s
LEFT JOIN (${tank_event_report}) e ON e.tank = s.tank AND e.event_id::DATE = s.data_date
GROUP BY s.tank, data_date, opening_tonnes, closing_tonnes
