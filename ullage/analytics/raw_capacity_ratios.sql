WITH numbers AS (${signal_numbers})
SELECT m.tank, m.ts, m.number AS kilos,
       CASE WHEN m.ts - l.ts <= INTERVAL 120 SECOND THEN l.ts END AS level_ts,
       CASE WHEN level_ts IS NOT NULL THEN l.number END AS level_pct,
       kilos / nullif(level_pct, 0) AS kg_per_pct, 100 * kg_per_pct AS capacity
FROM (FROM numbers WHERE signal = 'kilos') m
ASOF LEFT JOIN (FROM numbers WHERE signal = 'level') l ON m.tank = l.tank AND m.ts >= l.ts
