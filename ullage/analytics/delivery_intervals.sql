SELECT tank, event_id, quantity,
       epoch(time_first - lag(time_last) OVER w) / 3600 AS hours_since,
       lag(level_max) OVER w - level_min AS points_used,
       CASE WHEN points_used > 0.000001
            THEN level_min * hours_since / points_used END AS cover_hours
FROM (${continuous_events})
WHERE event_type = 'Unloading'
WINDOW w AS (PARTITION BY tank ORDER BY event_id)
