WITH counted AS (
  SELECT block_num // 100000 AS r, count(*) AS operations, count(DISTINCT block_num) AS blocks,
         sum(strlen(json_str)) AS payload_bytes
  FROM operations GROUP BY 1
),
ranges AS (SELECT unnest(generate_series(min(r), max(r))) AS r FROM counted)
SELECT CAST(r * 100000 AS INTEGER) AS first_block, CAST(r * 100000 + 99999 AS INTEGER) AS last_block,
       CAST(coalesce(operations, 0) AS BIGINT) AS operations, CAST(coalesce(blocks, 0) AS BIGINT) AS blocks,
       CAST(coalesce(payload_bytes, 0) AS BIGINT) AS payload_bytes
FROM ranges LEFT JOIN counted USING (r)
