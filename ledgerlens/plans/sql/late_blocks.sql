SELECT block_num, feed, delay_seconds FROM (
  SELECT block_num, feed, (epoch_us(landed_at) - epoch_us(try_strptime("timestamp", ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']))) / 1000000.0 AS delay_seconds FROM chain_blocks
) WHERE delay_seconds > 600
