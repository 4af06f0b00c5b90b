WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY block_num, feed ORDER BY landed_at) AS copy FROM chain_blocks WHERE feed IN ('feed-a', 'feed-b')
  ) WHERE copy = 1
), pairs AS (
  SELECT a.block_num,
         list_filter([
           CASE WHEN a.block_id IS DISTINCT FROM b.block_id THEN 'block_id' END,
           CASE WHEN a.previous IS DISTINCT FROM b.previous THEN 'previous' END,
           CASE WHEN a."timestamp" IS DISTINCT FROM b."timestamp" THEN 'timestamp' END,
           CASE WHEN a.transactions IS DISTINCT FROM b.transactions THEN 'transactions' END
         ], lambda x: x IS NOT NULL) AS differs
  FROM firsts a JOIN firsts b ON a.block_num = b.block_num AND a.feed = 'feed-a' AND b.feed = 'feed-b'
)
SELECT block_num, differs FROM pairs WHERE len(differs) > 0
