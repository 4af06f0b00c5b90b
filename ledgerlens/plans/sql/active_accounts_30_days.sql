WITH active AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS day, delegator, voter FROM operations),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM active),
named AS (SELECT day, delegator AS name, 'd' AS role FROM active UNION SELECT day, voter, 'v' FROM active)
SELECT c.day, count(DISTINCT name) FILTER (WHERE role = 'd') AS delegators,
       count(DISTINCT name) FILTER (WHERE role = 'v') AS voters, count(DISTINCT name) AS accounts
FROM calendar c LEFT JOIN named n ON n.day BETWEEN c.day - 29 AND c.day
GROUP BY c.day
