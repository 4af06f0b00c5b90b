SELECT CAST(b + 1 AS INTEGER) AS first_missing, CAST(nb - 1 AS INTEGER) AS last_missing, CAST(nb - b - 1 AS INTEGER) AS blocks
FROM (SELECT block_num AS b, lead(block_num) OVER (ORDER BY block_num) AS nb FROM (SELECT DISTINCT block_num FROM chain_blocks))
WHERE nb > b + 1
