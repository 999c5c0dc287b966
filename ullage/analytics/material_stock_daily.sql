SELECT data_date, coalesce(code, 'unknown') AS material, count(*) AS n_tanks,
       count(*) - count(mass) AS n_unmeasured, sum(mass) / 1000 AS tonnes
FROM (
    SELECT tank, ts::DATE AS data_date,
           last(gcas ORDER BY ts, reading_id) FILTER (gcas IS NOT NULL) AS code,
           last(kilos ORDER BY ts, reading_id) FILTER (isfinite(kilos)) AS mass
    FROM tank_readings GROUP BY ALL
)
GROUP BY ALL
