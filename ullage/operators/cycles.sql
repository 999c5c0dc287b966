-- The given readings, whose pump is filled, with their cycle and phase.
SELECT *,
       max(ts) FILTER (is_start) OVER (PARTITION BY batch, tank ORDER BY ts, reading_id)
           AS event_id,
       CASE pump WHEN 1 THEN 'Unloading' WHEN 0 THEN 'Discharge' END AS event_type
FROM (
    SELECT *, row_number() OVER w = 1 OR coalesce(pump - lag(pump) OVER w = 1, false) AS is_start
    FROM ${argument}
    WINDOW w AS (PARTITION BY batch, tank ORDER BY ts, reading_id)
)
