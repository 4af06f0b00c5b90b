WITH w AS (
  SELECT * FROM operations WHERE "timestamp" > (SELECT max("timestamp") FROM operations) - INTERVAL 3 DAY
), c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE operation_type = 'confirm_vote') AS confirms,
         count(*) FILTER (WHERE operation_type = 'confirm_vote' AND NOT (CASE WHEN NOT coalesce(json_valid(json_str), false) THEN false WHEN json_type(json_str) <> 'OBJECT' THEN false ELSE CASE json_type(json_str, '$.accepted') WHEN 'BOOLEAN' THEN json_extract_string(json_str, '$.accepted') = 'true' WHEN 'BIGINT' THEN CAST(json_extract_string(json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(json_extract_string(json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'HUGEINT' THEN CAST(json_extract_string(json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(json_extract_string(json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'VARCHAR' THEN length(json_extract_string(json_str, '$.accepted')) > 0 WHEN 'ARRAY' THEN true WHEN 'OBJECT' THEN true ELSE false END END)) AS rejections,
         count(*) FILTER (WHERE operation_type = 'send_voteorder') AS orders
  FROM w
)
SELECT 'confirmations' AS "check", CAST(confirms AS DOUBLE) AS observed, CAST(0.6 * orders AS DOUBLE) AS threshold, n > 0 AND confirms >= 0.6 * orders AS passed FROM c
