SELECT id, block_num, transaction_num, transaction_id, "timestamp", moment, voter, delegator, operation_type, json_str FROM operations WHERE operation_type = 'confirm_vote' AND moment >= 72000000 AND moment < 78000000
