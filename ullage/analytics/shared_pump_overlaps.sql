WITH deliveries AS (${unloadings})
SELECT a.tank, a.event_id, l.pump_tank, b.event_id AS pump_event_id,
       epoch(least(a.time_last, b.time_last) - greatest(a.time_first, b.time_first)) / 60
           AS overlap_minutes,
       a.quantity, b.quantity AS pump_quantity
FROM (${pump_links}) l
JOIN deliveries a ON a.tank = l.tank
JOIN deliveries b ON b.tank = l.pump_tank
WHERE l.tank <> l.pump_tank AND overlap_minutes > 0
