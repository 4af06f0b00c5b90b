SELECT count(*) AS operations,
       count(DISTINCT delegator) FILTER (WHERE operation_type = 'confirm_vote') AS delegators,
       count(DISTINCT voter) FILTER (WHERE operation_type = 'confirm_vote') AS voters
FROM operations
