WITH readings AS (${stored_readings(ts::DATE)}), draining AS (
    SELECT *,
           level_pct - min(level_pct) OVER (PARTITION BY tank, event_id ORDER BY ts, reading_id)
               AS rise
    FROM (${labelled_readings}) WHERE event_type = 'Discharge'
)
SELECT tank, event_id, max(rise) AS max_rise,
       last(level_pct ORDER BY ts, reading_id) FILTER (level_pct IS NOT NULL)
           - first(level_pct ORDER BY ts, reading_id) FILTER (level_pct IS NOT NULL) AS net_change
FROM draining GROUP BY tank, event_id
HAVING ${is_reported} AND round(max(rise), 6) > 5
