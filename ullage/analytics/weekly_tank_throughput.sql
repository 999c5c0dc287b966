SELECT tank, year(event_id)::INTEGER AS year, week,
       count(*) FILTER (event_type = 'Unloading') AS n_unloadings,
       coalesce(sum(quantity) FILTER (event_type = 'Unloading'), 0) AS tonnes_in,
       sum(railcars) AS railcars,
       coalesce(sum(hours) FILTER (event_type = 'Unloading'), 0) AS unloading_hours,
       count(*) FILTER (event_type = 'Discharge') AS n_discharges,
       coalesce(sum(quantity) FILTER (event_type = 'Discharge'), 0) AS tonnes_out,
       count(*) - count(quantity) AS n_unmeasured
FROM (${tank_event_report}) GROUP BY ALL
