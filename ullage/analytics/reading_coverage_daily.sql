WITH signals AS (
    SELECT tank, ts::DATE AS data_date, ts, reading_id,
           unnest(['level', 'temperature', 'density', 'kilos', 'pump', 'discharge']) AS signal,
           isfinite(unnest([level_pct, temperature, density, kilos, pump, discharge])) IS TRUE
               AS known
    FROM tank_readings
), bounded AS (
    SELECT *, max(ts) FILTER (known) OVER (series ORDER BY ts, reading_id) AS since,
           min(ts) FILTER (known) OVER (series ORDER BY ts DESC, reading_id DESC) AS until
    FROM signals WINDOW series AS (PARTITION BY tank, data_date, signal)
)
SELECT tank, data_date, signal, count(*) FILTER (known) AS n_measured,
       count(until - since) FILTER (NOT known) AS n_bridged,
       count(since) FILTER (until IS NULL) AS n_held,
       count(*) FILTER (since IS NULL) AS n_unfilled,
       max(epoch(until - since) / 60) FILTER (NOT known) AS longest_bridge_minutes
FROM bounded GROUP BY ALL
