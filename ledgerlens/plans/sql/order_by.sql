SELECT id, block_num, transaction_num, transaction_id, "timestamp", moment, voter, delegator, operation_type, json_str FROM operations
ORDER BY CASE operation_type WHEN 'set_rules' THEN 1 WHEN 'send_voteorder' THEN 2 WHEN 'confirm_vote' THEN 3 END NULLS LAST, moment DESC
