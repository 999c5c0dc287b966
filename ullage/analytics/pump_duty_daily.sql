WITH held AS (
    SELECT tank, ts, number, lead(ts, 1, ts) OVER w AS until, lag(number) OVER w AS earlier
    FROM (${signal_numbers}) WHERE signal = 'pump'
    WINDOW w AS (PARTITION BY tank ORDER BY ts)
), pieces AS (
    SELECT *, epoch(least(until, midnight + INTERVAL 1 DAY) - greatest(ts, midnight)) AS length
    FROM (
        SELECT *, unnest(generate_series(date_trunc('day', ts), until, INTERVAL 1 DAY)) AS midnight
        FROM held
    )
)
SELECT tank, midnight::DATE AS data_date,
       coalesce(sum(length) FILTER (number = 1), 0)::BIGINT AS run_seconds,
       coalesce(sum(length) FILTER (number = 0), 0)::BIGINT AS off_seconds,
       coalesce(sum(length) FILTER (number NOT IN (0, 1)), 0)::BIGINT AS other_seconds,
       count(*) FILTER (number = 1 AND earlier = 0 AND ts >= midnight) AS n_starts
FROM pieces GROUP BY ALL
