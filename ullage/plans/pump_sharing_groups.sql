WITH RECURSIVE links AS (
    SELECT * FROM (${pump_links}) WHERE trim(pump_tank, ' ') <> ''
), edges AS (
    SELECT tank AS a, pump_tank AS b FROM links UNION SELECT pump_tank, tank FROM links
), reach(name, reached) AS (
    SELECT tank, tank
    FROM (SELECT tank FROM tank_config WHERE tank IS NOT NULL UNION SELECT pump_tank FROM links)
    UNION
    SELECT name, b FROM reach JOIN edges ON a = reached
)
SELECT name, min(reached) AS group_name, count(*) AS group_size,
       EXISTS (SELECT 1 FROM tank_config WHERE tank = name) AS is_configured
FROM reach GROUP BY name
