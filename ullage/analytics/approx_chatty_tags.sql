SELECT ts::DATE AS data_date, tag, count(*) AS approx_samples,
       (sum(count(*)) OVER (PARTITION BY ts::DATE))::BIGINT AS day_samples
FROM tag_samples GROUP BY ts::DATE, tag
QUALIFY 100 * approx_samples >= day_samples
