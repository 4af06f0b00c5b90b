WITH merged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY block_num
                                 ORDER BY CASE WHEN feed = 'feed-a' THEN 0 ELSE 1 END, feed, landed_at, block_id) AS copy
    FROM chain_blocks
  ) WHERE copy = 1
)
SELECT block_num, feed, landed_at, block_id, previous, "timestamp", witness FROM merged
