SELECT 'operations' AS "table", count(*) AS rows FROM operations
UNION ALL SELECT 'properties_log', count(*) FROM properties_log
