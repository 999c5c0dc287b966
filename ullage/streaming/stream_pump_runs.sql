SELECT tank, ts AS started_at,
       min(ts) FILTER (number <> 1) OVER (PARTITION BY tank ORDER BY ts DESC) AS stopped_at,
       epoch(stopped_at - started_at)::BIGINT AS seconds
FROM (${signal_numbers})
WHERE signal = 'pump'
QUALIFY number = 1 AND lag(number) OVER (PARTITION BY tank ORDER BY ts) = 0
