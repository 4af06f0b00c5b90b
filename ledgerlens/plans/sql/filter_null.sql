SELECT delegator, count(*) AS operations_count, max(moment) FILTER (WHERE operation_type = 'confirm_vote') AS last_confirmation
FROM operations GROUP BY delegator
HAVING max(moment) FILTER (WHERE operation_type = 'confirm_vote') IS NULL
