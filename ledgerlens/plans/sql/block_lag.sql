WITH parsed AS (
  SELECT block_num, feed, landed_at, block_id, try_strptime("timestamp", ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS t FROM chain_blocks WHERE block_num % 50 = 0
), one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY block_num ORDER BY CASE WHEN feed = 'feed-a' THEN 0 ELSE 1 END, feed, landed_at) AS copy
    FROM parsed WHERE t IS NOT NULL
  ) WHERE copy = 1
), lagged AS (
  SELECT block_num, CAST(floor((epoch_us((SELECT max(landed_at) FROM chain_blocks)) - epoch_us(t)) / 1000000.0) AS BIGINT) AS behind FROM one
)
SELECT block_num, CASE WHEN behind < 3 THEN 0 ELSE behind END AS lag, CASE WHEN behind < 3 THEN 0 ELSE behind END > 200 AS buffering FROM lagged
