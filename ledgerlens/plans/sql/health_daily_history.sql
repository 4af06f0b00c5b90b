WITH bounds AS (
  SELECT min(CAST("timestamp" AT TIME ZONE 'UTC' AS DATE)) AS lo, max(CAST("timestamp" AT TIME ZONE 'UTC' AS DATE)) AS hi FROM operations
), days AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
), c AS (
  SELECT d.day, count(o.id) AS n,
         count(o.id) FILTER (WHERE o.operation_type = 'confirm_vote') AS confirms,
         count(o.id) FILTER (WHERE o.operation_type = 'confirm_vote' AND NOT (CASE WHEN NOT coalesce(json_valid(o.json_str), false) THEN false WHEN json_type(o.json_str) <> 'OBJECT' THEN false ELSE CASE json_type(o.json_str, '$.accepted') WHEN 'BOOLEAN' THEN json_extract_string(o.json_str, '$.accepted') = 'true' WHEN 'BIGINT' THEN CAST(json_extract_string(o.json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(json_extract_string(o.json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'HUGEINT' THEN CAST(json_extract_string(o.json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(json_extract_string(o.json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'VARCHAR' THEN length(json_extract_string(o.json_str, '$.accepted')) > 0 WHEN 'ARRAY' THEN true WHEN 'OBJECT' THEN true ELSE false END END)) AS rejections,
         count(o.id) FILTER (WHERE o.operation_type = 'send_voteorder') AS orders
  FROM days d
  LEFT JOIN operations o ON o."timestamp" > (CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 3 DAY) AT TIME ZONE 'UTC'
  GROUP BY d.day
)
SELECT day, 'volume' AS "check", CAST(n AS DOUBLE) AS observed, 4.0::DOUBLE AS threshold, n >= 4 AS passed FROM c
UNION ALL SELECT day, 'rejections', CAST(rejections AS DOUBLE), CAST(0.5 * confirms AS DOUBLE), n > 0 AND rejections <= 0.5 * confirms FROM c
UNION ALL SELECT day, 'confirmations', CAST(confirms AS DOUBLE), CAST(0.6 * orders AS DOUBLE), n > 0 AND confirms >= 0.6 * orders FROM c
