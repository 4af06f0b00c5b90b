SELECT id, block_num, transaction_num, transaction_id, "timestamp", moment, voter, delegator, operation_type, json_str FROM operations WHERE delegator IN ('halbrisator-york', 'ertnornu')
