WITH registry AS (SELECT tank FROM tag_registry WHERE tank IS NOT NULL),
     config AS (SELECT tank FROM tank_config WHERE tank IS NOT NULL),
     cells AS (${registry_cells}),
     tags AS (SELECT tag FROM cells WHERE tag IS NOT NULL)
SELECT 'repeated_in_registry' AS finding, tank AS name
FROM registry GROUP BY tank HAVING count(*) > 1
UNION SELECT 'repeated_in_config', tank FROM config GROUP BY tank HAVING count(*) > 1
UNION SELECT 'not_registered', tank FROM config ANTI JOIN registry USING (tank)
UNION SELECT 'not_configured', tank FROM registry ANTI JOIN config USING (tank)
UNION SELECT 'unused_factor', tank FROM quantity_factors ANTI JOIN config USING (tank)
UNION SELECT 'missing_tag', tank FROM cells WHERE tag IS NULL
UNION SELECT 'unknown_pump', pump_tank
FROM (${pump_links})
      ANTI JOIN registry r ON pump_tank = r.tank
UNION SELECT 'shared_tag', tag FROM tags GROUP BY tag HAVING count(*) > 1
UNION SELECT 'silent_tag', tag FROM tags ANTI JOIN tag_samples USING (tag)
UNION SELECT 'unregistered_tag', tag FROM tag_samples ANTI JOIN tags USING (tag)
