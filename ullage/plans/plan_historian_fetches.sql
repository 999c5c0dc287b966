WITH needed AS (
    SELECT tag, count(DISTINCT tank) AS n_tanks
    FROM (${registry_cells}) WHERE tag IS NOT NULL GROUP BY tag
), landed AS (
    SELECT tag, status, refetch FROM (${triage_responses})
    WHERE retrieval_mode = 'lab' AND is_latest AND data_date = DATE '2024-01-09'
)
SELECT tag, replace(tag, '#', '*') AS lookup_tag, 'lab' AS retrieval_mode, 120000 AS interval_ms,
       '2024-01-09T00:00:00.000Z' AS start_time, '2024-01-09T23:59:59.000Z' AS end_time, n_tanks,
       coalesce(status, 'no_response') AS last_status, coalesce(refetch, true) AS is_due
FROM needed LEFT JOIN landed USING (tag)
