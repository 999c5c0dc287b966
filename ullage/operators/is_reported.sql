max(ts) - min(ts) > INTERVAL 20 MINUTE AND count(*) FILTER (level_pct NOT BETWEEN 0 AND 100) = 0
