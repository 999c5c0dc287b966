SELECT tank, date_trunc('hour', ts) AS hour_start, ts::DATE AS data_date, hour(ts) AS hour,
       greatest(first(level_pct ORDER BY ts, reading_id)
                - last(level_pct ORDER BY ts, reading_id), 0) AS draw
FROM tank_readings WHERE level_pct BETWEEN 0 AND 100 GROUP BY ALL
