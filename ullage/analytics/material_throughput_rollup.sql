WITH codes AS (
    SELECT tank, ts, arg_max(gcas, reading_id) AS gcas
    FROM tank_readings WHERE gcas IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT e.*, coalesce(gcas, 'unknown') AS material, event_id::DATE AS data_date
    FROM (${tank_event_report}) e ASOF LEFT JOIN codes c ON e.tank = c.tank AND e.time_first >= c.ts
)
SELECT CASE grouping(material, data_date) WHEN 0 THEN 'day' WHEN 1 THEN 'material'
            ELSE 'total' END AS grain,
       material, data_date, count(*) AS n_events, count(DISTINCT tank) AS n_tanks,
       coalesce(sum(quantity) FILTER (event_type = 'Unloading'), 0) AS tonnes_in,
       coalesce(sum(quantity) FILTER (event_type = 'Discharge'), 0) AS tonnes_out
FROM moves GROUP BY ROLLUP (material, data_date) HAVING count(*) > 0
