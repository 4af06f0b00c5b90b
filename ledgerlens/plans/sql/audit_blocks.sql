SELECT block_num, feed, landed_at, CAST(len(transactions) AS INTEGER) AS transactions,
       coalesce(len(list_filter(transactions, lambda t: coalesce(t.block_num = chain_blocks.block_num, false) = false)) = 0, false) AS numbers_match,
       try_strptime("timestamp", ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) IS NOT NULL AS time_valid
FROM chain_blocks
