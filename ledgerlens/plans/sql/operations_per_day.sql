SELECT count(*) AS count, date_trunc('day', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS date
FROM operations GROUP BY 2 ORDER BY 2 DESC
