SELECT id, block_num, transaction_num, transaction_id, "timestamp", moment, voter, delegator, operation_type, json_str FROM operations
WHERE "timestamp" > (SELECT max("timestamp") FROM operations) - INTERVAL 3 DAY
ORDER BY moment DESC, id DESC
