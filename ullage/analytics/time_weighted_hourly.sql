WITH held AS (
    SELECT tag, ts, number, lead(ts) OVER (PARTITION BY tag ORDER BY ts) AS until
    FROM (${clean_raw_samples}) WHERE number IS NOT NULL
), pieces AS (
    SELECT *, epoch(least(until, hour_start + INTERVAL 1 HOUR) - greatest(ts, hour_start)) AS length
    FROM (SELECT *, unnest(range(date_trunc('hour', ts), until, INTERVAL 1 HOUR)) AS hour_start
          FROM held)
)
SELECT tag, hour_start, sum(length)::BIGINT AS covered_seconds,
       sum(length * number) / sum(length) AS weighted_mean,
       min(number) AS held_min, max(number) AS held_max
FROM pieces GROUP BY tag, hour_start
