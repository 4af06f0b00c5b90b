SELECT id, block_num, reasons FROM (
  SELECT id, block_num,
    list_filter([
      CASE WHEN id IS NULL OR block_num IS NULL OR transaction_num IS NULL OR transaction_id IS NULL OR "timestamp" IS NULL
                OR moment IS NULL OR voter IS NULL OR delegator IS NULL OR operation_type IS NULL OR json_str IS NULL
           THEN 'null_column' END,
      CASE WHEN coalesce(length(transaction_id) > 40, false) THEN 'transaction_id_length' END,
      CASE WHEN coalesce(NOT (length(delegator) BETWEEN 1 AND 16) OR NOT (length(voter) BETWEEN 1 AND 16), false) THEN 'account_length' END,
      CASE WHEN coalesce(operation_type NOT IN ('set_rules', 'send_voteorder', 'confirm_vote'), false) THEN 'operation_type' END,
      CASE WHEN coalesce(transaction_num < 0 OR transaction_num > 9999, false) THEN 'position_range' END,
      CASE WHEN coalesce(id // 10000 <> CAST(block_num AS BIGINT) * 10000 + transaction_num OR id % 10000 < 0, false) THEN 'id_mismatch' END,
      CASE WHEN coalesce(moment <> CAST(CAST(block_num AS VARCHAR) || '.' || lpad(CAST(transaction_num AS VARCHAR), 4, '0') AS DECIMAL(14,4)), false) THEN 'moment_mismatch' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM operations
) WHERE len(reasons) > 0
