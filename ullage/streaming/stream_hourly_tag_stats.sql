SELECT tag, date_trunc('hour', ts) AS hour_start, count(*) AS n_samples,
       avg(number) AS number_mean, min(number) AS number_min, max(number) AS number_max
FROM (
    SELECT DISTINCT tag, ts, raw_value, ${number(raw_value)} AS number
    FROM tag_samples WHERE quality = 3
)
WHERE number IS NOT NULL
GROUP BY ALL
