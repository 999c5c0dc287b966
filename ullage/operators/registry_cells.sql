SELECT tank, line_no,
       unnest(['temperature', 'level', 'pump', 'density', 'kilos', 'gcas']) AS signal,
       unnest([temperature_tag, level_tag, pump_tag, density_tag, kilos_tag, gcas_tag]) AS tag
FROM (${tank_lines(tag_registry)})
