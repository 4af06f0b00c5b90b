SELECT delegator, voter, count(DISTINCT id) AS versions, min(moment) AS first_change, max(moment) AS last_change
FROM operations WHERE operation_type = 'set_rules' GROUP BY delegator, voter
