SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT delegator) AS delegators,
       count(DISTINCT voter) AS voters, count(*) AS operations
FROM operations GROUP BY 1
