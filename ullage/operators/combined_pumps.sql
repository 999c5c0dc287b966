WITH own AS (
    SELECT r.*, c.extra_pumps FROM readings r JOIN (${tank_lines(tank_config)}) c USING (tank)
), first_at_time AS (
    SELECT * FROM readings QUALIFY reading_id = min(reading_id) OVER (PARTITION BY batch, tank, ts)
), sources AS (
    SELECT batch, tank, ts, reading_id, extra_pumps, NULL AS pump_tank, pump, bad_pump FROM own
    UNION ALL
    SELECT o.batch, o.tank, o.ts, o.reading_id, o.extra_pumps, l.pump_tank, e.pump,
           b.tank IS NOT NULL
    FROM own o
    JOIN (${pump_links}) l ON l.tank = o.tank
    LEFT JOIN first_at_time e ON e.tank = l.pump_tank AND e.batch = o.batch AND e.ts = o.ts
    LEFT JOIN (SELECT DISTINCT batch, tank FROM readings WHERE bad_pump) b
        ON b.tank = l.pump_tank AND b.batch = o.batch
), carried AS (
    SELECT *,
           coalesce(last_value(pump IGNORE NULLS) OVER past,
                    CASE WHEN pump_tank IS NOT NULL
                         THEN last_value(pump IGNORE NULLS) OVER future END) AS state
    FROM sources
    WINDOW past AS (PARTITION BY batch, tank, pump_tank ORDER BY ts, reading_id),
           future AS (PARTITION BY batch, tank, pump_tank ORDER BY ts DESC, reading_id DESC)
), coerced AS (
    SELECT *,
           CASE WHEN bool_or(TRY_CAST(trunc(state) AS INTEGER) IS NULL OR bad_pump)
                     OVER (PARTITION BY batch, tank, pump_tank)
                THEN 0 ELSE TRY_CAST(trunc(state) AS INTEGER) END AS bits
    FROM carried
)
SELECT batch, reading_id, tank, ts,
       CASE WHEN extra_pumps IS NULL THEN max(state) ELSE bit_or(bits) END AS pump
FROM coerced
GROUP BY batch, reading_id, tank, ts, extra_pumps
