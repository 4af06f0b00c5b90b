WITH present AS (SELECT DISTINCT CAST(block_num AS BIGINT) AS b FROM chain_blocks)
SELECT min(b) AS last_processed_block FROM present p
WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.b = p.b + 1)
