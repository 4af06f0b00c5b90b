WITH timed AS (
  SELECT block_num, landed_at, epoch_us(landed_at) - epoch_us(try_cast("timestamp" AS TIMESTAMP)) AS behind
  FROM chain_blocks WHERE block_num % 50 = 0 AND try_cast("timestamp" AS TIMESTAMP) IS NOT NULL
),
readings AS (
  SELECT block_num, min(landed_at) AS landed_at,
         arg_min(CASE WHEN behind < 3000000 THEN 0 ELSE behind // 1000000 END, (landed_at, behind)) AS lag
  FROM timed GROUP BY block_num
),
numbers AS (SELECT DISTINCT block_num FROM chain_blocks),
reached AS (
  SELECT min(block_num) AS cursor FROM numbers n
  WHERE NOT EXISTS (SELECT 1 FROM numbers m WHERE m.block_num = n.block_num + 1)
)
SELECT block_num, 'lag' AS "key", CAST(lag AS VARCHAR) AS "value" FROM readings
UNION ALL SELECT block_num, 'buffering', CASE WHEN lag > 200 THEN 'true' ELSE 'false' END FROM readings
UNION ALL SELECT block_num, 'lag_update_time', strftime(date_trunc('millisecond', landed_at), '%Y-%m-%dT%H:%M:%S.') || lpad(CAST(epoch_us(landed_at) // 1000 % 1000 AS VARCHAR), 3, '0') || 'Z' FROM readings
UNION ALL SELECT cursor, 'last_processed_block', CAST(cursor AS VARCHAR) FROM reached WHERE cursor IS NOT NULL
