SELECT tag, ts::DATE AS data_date, count(*) AS n_samples,
       count(*) FILTER (quality = 3) AS n_good, count(*) FILTER (quality = 0) AS n_bad,
       count(*) FILTER (quality = 3 AND ${is_bad_text(raw_value)}) AS n_bad_text,
       count(*) - count(DISTINCT whole_seconds) AS n_repeats,
       count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS n_late,
       max(gap) FILTER (quality = 3) AS longest_gap_seconds
FROM (
    SELECT *, epoch(date_trunc('second', ts))::BIGINT AS whole_seconds,
           whole_seconds
               - lag(whole_seconds) OVER (PARTITION BY tag, ts::DATE, quality ORDER BY ts) AS gap
    FROM tag_samples
)
GROUP BY ALL
