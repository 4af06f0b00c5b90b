SELECT block_num, delegator, voter, operation_type FROM operations
