SELECT *, median(abs(rate_approx - median_rate)) OVER (PARTITION BY tank) AS mad,
       CASE WHEN mad >= 1e-9 THEN (rate_approx - median_rate) / mad END AS score
FROM (
    SELECT tank, event_id, rate_approx, median(rate_approx) OVER (PARTITION BY tank) AS median_rate
    FROM (${unloadings})
    WHERE rate_approx IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY tank) >= 5
)
