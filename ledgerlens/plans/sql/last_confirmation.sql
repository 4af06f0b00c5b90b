SELECT CAST(1 AS BIGINT) AS r, id, block_num, transaction_num, transaction_id, "timestamp", moment, voter, delegator, operation_type, json_str
FROM (
  SELECT *, row_number() OVER (PARTITION BY delegator ORDER BY moment DESC, id DESC) AS pick
  FROM operations WHERE operation_type = 'confirm_vote'
)
WHERE pick = 1
