WITH pieces AS (
    SELECT hour_start, greatest(time_first, hour_start) AS since,
           least(time_last, hour_start + INTERVAL 1 HOUR) AS until
    FROM (
        SELECT *, unnest(range(date_trunc('hour', time_first), time_last, INTERVAL 1 HOUR))
            AS hour_start
        FROM (${unloadings})
    )
), counted AS (
    SELECT *,
           (SELECT count(*) FROM pieces o WHERE o.since <= p.since AND p.since < o.until) AS running
    FROM pieces p
)
SELECT hour_start, count(*) AS n_events, sum(epoch(until - since)) / 60 AS unloading_minutes,
       max(running) AS peak, first(since ORDER BY running DESC, since) AS peak_at
FROM counted GROUP BY hour_start
