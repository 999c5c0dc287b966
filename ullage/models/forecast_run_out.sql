WITH valid AS (
    SELECT tank, ts, level_pct, coalesce(pump = 1, false) AS is_pumping,
           date_trunc('hour', ts) AS hour_start,
           row_number() OVER (PARTITION BY tank ORDER BY ts, reading_id) AS place
    FROM tank_readings WHERE level_pct BETWEEN 0 AND 100
), hours AS (
    SELECT tank, greatest(min(place) - 1, 1) AS start_place, max(place) AS end_place,
           bool_or(is_pumping) AS pumped
    FROM valid GROUP BY tank, hour_start
), latest AS (
    SELECT tank, max(ts) AS measured_at, arg_max(level_pct, place) AS level_pct
    FROM valid GROUP BY tank
), draws AS (
    SELECT h.tank, greatest(round(sum(a.level_pct - b.level_pct), 6), 0)
                   / nullif(sum(epoch_us(b.ts) - epoch_us(a.ts)) / 3.6e9, 0) AS draw_per_hour
    FROM hours h
    JOIN valid a ON a.tank = h.tank AND a.place = h.start_place
    JOIN valid b ON b.tank = h.tank AND b.place = h.end_place
    JOIN latest l ON l.tank = h.tank
    WHERE NOT pumped AND NOT a.is_pumping AND round(b.level_pct - a.level_pct, 6) <= 0.5
      AND b.ts::DATE > measured_at::DATE - 7
    GROUP BY h.tank
)
SELECT tank, measured_at, level_pct, draw_per_hour,
       CASE WHEN level_pct <= 10 THEN 0
            ELSE (level_pct - 10) / nullif(draw_per_hour, 0) END AS hours_to_reserve
FROM latest LEFT JOIN draws USING (tank)
