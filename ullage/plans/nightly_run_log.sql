WITH skips AS (
    SELECT data_date + 1 AS run_date, count(DISTINCT tank) AS tanks_skipped
    FROM (${quarantine_tank_days}) GROUP BY ALL
), found AS (
    SELECT run_date, count(DISTINCT tank) AS tanks_reported,
           count(*) FILTER (event_type = 'Unloading') AS unloadings,
           count(*) FILTER (event_type = 'Discharge') AS discharges
    FROM (${backfill_daily_reports}) GROUP BY run_date
), shown AS (
    SELECT tank, ts::DATE + 1 AS run_date,
           unnest(['temperature', 'level', 'pump', 'density', 'kilos', 'gcas']) AS signal,
           unnest([temperature, level_pct, pump, density, kilos, gcas]) AS text
    FROM (${period_readings})
), empties AS (
    SELECT run_date, count(*) AS empty_tags
    FROM (SELECT run_date, tag FROM shown JOIN (${registry_cells}) USING (tank, signal)
          WHERE tag IS NOT NULL GROUP BY run_date, tag HAVING count(text) = 0)
    GROUP BY run_date
), runs AS (
    SELECT DATE '2024-01-04' + unnest(range(7))::INTEGER AS run_date, n_configured
    FROM (SELECT count(DISTINCT tank) AS n_configured FROM tank_config)
)
SELECT run_date,
       CASE coalesce(tanks_skipped, 0) WHEN n_configured THEN 'failed' WHEN 0 THEN 'complete'
            ELSE 'partial' END AS status,
       n_configured,
       coalesce(tanks_skipped, 0) AS n_skipped,
       coalesce(tanks_reported, 0) AS n_reported,
       n_configured - n_skipped - n_reported AS n_quiet,
       coalesce(unloadings, 0) AS n_unloadings,
       coalesce(discharges, 0) AS n_discharges,
       coalesce(empty_tags, 0) AS n_empty_tags
FROM runs LEFT JOIN skips USING (run_date) LEFT JOIN found USING (run_date)
LEFT JOIN empties USING (run_date)
