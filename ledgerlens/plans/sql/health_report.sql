WITH w AS (
  SELECT * FROM operations WHERE "timestamp" > (SELECT max(written_at) FROM properties_log) - INTERVAL 3 DAY
), c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE operation_type = 'confirm_vote') AS confirms,
         count(*) FILTER (WHERE operation_type = 'confirm_vote' AND NOT (CASE WHEN NOT coalesce(json_valid(json_str), false) THEN false WHEN json_type(json_str) <> 'OBJECT' THEN false ELSE CASE json_type(json_str, '$.accepted') WHEN 'BOOLEAN' THEN json_extract_string(json_str, '$.accepted') = 'true' WHEN 'BIGINT' THEN CAST(json_extract_string(json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(json_extract_string(json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'HUGEINT' THEN CAST(json_extract_string(json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(json_extract_string(json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'VARCHAR' THEN length(json_extract_string(json_str, '$.accepted')) > 0 WHEN 'ARRAY' THEN true WHEN 'OBJECT' THEN true ELSE false END END)) AS rejections,
         count(*) FILTER (WHERE operation_type = 'send_voteorder') AS orders
  FROM w
), cur AS (SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS pick FROM properties_log) WHERE pick = 1), p AS (
  SELECT
    (SELECT TRY_CAST(nullif(regexp_extract(value, '^\s*(\d+)', 1), '') AS BIGINT) FROM cur WHERE key = 'lag') AS lag,
    (SELECT TRY_CAST(nullif(trim(value), '') AS TIMESTAMPTZ) FROM cur WHERE key = 'lag_update_time') AS lag_update_time,
    (SELECT CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY' THEN json_array_length(value) END FROM cur WHERE key = 'block_sources') AS sources,
    (SELECT TRY_CAST(nullif(regexp_extract(value, '^\s*(\d+)', 1), '') AS BIGINT) FROM cur WHERE key = 'last_processed_block') AS cursor,
    (SELECT max(written_at) FROM properties_log) AS now,
    (SELECT max(block_num) FROM chain_blocks) AS head
)
SELECT 'volume' AS "check", CAST(n AS DOUBLE) AS observed, 4.0::DOUBLE AS threshold, n >= 4 AS passed FROM c
UNION ALL SELECT 'rejections' AS "check", CAST(rejections AS DOUBLE) AS observed, CAST(0.5 * confirms AS DOUBLE) AS threshold, n > 0 AND rejections <= 0.5 * confirms AS passed FROM c
UNION ALL SELECT 'confirmations' AS "check", CAST(confirms AS DOUBLE) AS observed, CAST(0.6 * orders AS DOUBLE) AS threshold, n > 0 AND confirms >= 0.6 * orders AS passed FROM c
UNION ALL SELECT 'lag' AS "check", CAST(lag AS DOUBLE) AS observed, 20.0::DOUBLE AS threshold, coalesce(lag < 20, false) AS passed FROM p
UNION ALL SELECT 'freshness' AS "check", (epoch_us(now) - epoch_us(lag_update_time)) / 1000000.0 AS observed, 300.0::DOUBLE AS threshold, coalesce((epoch_us(now) - epoch_us(lag_update_time)) / 1000000.0 < 300, false) AS passed FROM p
UNION ALL SELECT 'sources' AS "check", CAST(sources AS DOUBLE) AS observed, 1.0::DOUBLE AS threshold, coalesce(sources > 1, false) AS passed FROM p
UNION ALL SELECT 'head_distance' AS "check", CAST(head - cursor AS DOUBLE) AS observed, 18.0::DOUBLE AS threshold, coalesce(head - cursor <= 18, false) AS passed FROM p
