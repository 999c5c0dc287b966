WITH pumps AS (
    SELECT tank, ts, ${finite(pump)} AS pump FROM tank_readings
    QUALIFY reading_id = min(reading_id) OVER (PARTITION BY tank, ts)
)
SELECT l.tank, l.pump_tank, count(r.ts) AS n_readings, count(p.pump) AS n_matched,
       count(*) FILTER (p.pump = 1) AS n_running, max(r.ts) FILTER (p.pump = 1) AS last_running_at
FROM (${pump_links}) l
LEFT JOIN tank_readings r ON r.tank = l.tank
LEFT JOIN pumps p ON p.tank = l.pump_tank AND p.ts = r.ts
GROUP BY ALL
