SELECT CAST(row_number() OVER (ORDER BY operations_count DESC, delegator) AS INTEGER) AS rank, delegator, operations_count
FROM (SELECT delegator, count(*) AS operations_count FROM operations GROUP BY delegator)
ORDER BY rank
LIMIT 10
