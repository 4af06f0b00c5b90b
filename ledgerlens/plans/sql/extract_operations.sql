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
)
SELECT block_num, transaction_num, operation_num, transaction_id,
       try_strptime(block_time, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AT TIME ZONE 'UTC' AS "timestamp",
       json_extract_string(json, '$.voter') AS voter, json_extract_string(json, '$.delegator') AS delegator,
       CAST(json_extract(json, '$.command') AS VARCHAR) AS command
FROM proto WHERE coalesce(json_valid(json) AND json_type(json) = 'OBJECT', false)
