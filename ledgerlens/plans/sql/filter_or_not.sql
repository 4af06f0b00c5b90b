SELECT id, block_num, transaction_num, transaction_id, "timestamp", moment, voter, delegator, operation_type, json_str FROM operations WHERE operation_type = 'set_rules' OR NOT (transaction_num < 3)
