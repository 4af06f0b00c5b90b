SELECT id, block_num, transaction_num, transaction_id, "timestamp", moment, voter, delegator, operation_type, json_str
FROM (
  SELECT *, row_number() OVER (PARTITION BY delegator, voter ORDER BY moment DESC, id DESC) AS pick
  FROM operations
  WHERE operation_type = 'set_rules' AND moment <= 80000000 
)
WHERE pick = 1
