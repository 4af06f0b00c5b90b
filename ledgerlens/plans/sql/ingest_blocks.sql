WITH merged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY block_num
                                 ORDER BY CASE WHEN feed = 'feed-a' THEN 0 ELSE 1 END, feed, landed_at, block_id) AS copy
    FROM chain_blocks
  ) WHERE copy = 1
), txs AS (
  SELECT block_num, "timestamp" AS block_time, transactions, unnest(range(len(transactions))) AS tx_num FROM merged
), ops AS (
  SELECT block_num, block_time, tx_num, transactions[tx_num + 1].transaction_id AS transaction_id,
         transactions[tx_num + 1].operations AS operations, unnest(range(len(transactions[tx_num + 1].operations))) AS op_num
  FROM txs
), proto AS (
  SELECT block_num, block_time, CAST(tx_num AS INTEGER) AS transaction_num, CAST(op_num AS INTEGER) AS operation_num, transaction_id,
         CASE WHEN json_valid(operations[op_num + 1].json) THEN operations[op_num + 1].json END AS json
  FROM ops
  WHERE operations[op_num + 1].kind = 'custom_json' AND operations[op_num + 1].id = 'delegation'
), classified AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(json_valid(json) AND json_type(json) = 'OBJECT' AND json_type(json, '$.delegator') = 'VARCHAR'
                        AND json_type(json, '$.voter') = 'VARCHAR' AND json_type(json, '$.command') = 'OBJECT', false) THEN 'bad_json'
      WHEN json_extract(json, '$.command.rulesets') IS NULL AND json_extract(json, '$.command.permlink') IS NULL
           AND json_extract(json, '$.command.order_ref') IS NULL THEN 'unrecognized'
      WHEN NOT (length(json_extract_string(json, '$.delegator')) BETWEEN 1 AND 16 AND length(json_extract_string(json, '$.voter')) BETWEEN 1 AND 16) THEN 'account_length'
      WHEN try_strptime(block_time, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) IS NULL THEN 'bad_time'
    END AS reason
  FROM proto
), rows AS (
  SELECT CAST(block_num AS BIGINT) * 100000000 + transaction_num * 10000 + operation_num AS id,
         block_num, CAST(transaction_num AS SMALLINT) AS transaction_num, transaction_id,
         try_strptime(block_time, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AT TIME ZONE 'UTC' AS "timestamp",
         CAST(CAST(block_num AS VARCHAR) || '.' || lpad(CAST(transaction_num AS VARCHAR), 4, '0') AS DECIMAL(14,4)) AS moment,
         json_extract_string(json, '$.voter') AS voter, json_extract_string(json, '$.delegator') AS delegator,
         CASE WHEN json_extract(json, '$.command.rulesets') IS NOT NULL THEN 'set_rules'
              WHEN json_extract(json, '$.command.permlink') IS NOT NULL THEN 'send_voteorder'
              ELSE 'confirm_vote' END AS operation_type,
         CAST(json_extract(json, '$.command') AS VARCHAR) AS json_str
  FROM classified WHERE reason IS NULL
)
SELECT * FROM rows WHERE id NOT IN (SELECT id FROM operations)
