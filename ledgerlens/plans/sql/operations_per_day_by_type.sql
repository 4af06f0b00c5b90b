SELECT date_trunc('day', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS date, operation_type, count(*) AS count
FROM operations GROUP BY 1, 2
