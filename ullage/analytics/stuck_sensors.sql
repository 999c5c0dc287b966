SELECT tank, signal, min(ts) AS time_first, max(ts) AS time_last, count(*) AS n_samples, number
FROM (
    SELECT *, row_number() OVER (PARTITION BY tank, signal ORDER BY ts)
                  - row_number() OVER (PARTITION BY tank, signal, number ORDER BY ts) AS run
    FROM (${signal_numbers}) WHERE signal IN ('level', 'temperature', 'kilos')
)
GROUP BY tank, signal, number, run
HAVING count(*) >= 10 AND max(ts) - min(ts) >= INTERVAL 6 HOUR
