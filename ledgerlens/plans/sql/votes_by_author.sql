WITH once AS (SELECT DISTINCT * FROM linked_operations),
orders AS (SELECT * FROM once WHERE operation_type = 'send_voteorder'),
answers AS (
  SELECT *, CASE WHEN NOT coalesce(json_valid(json_str), false) THEN false WHEN json_type(json_str) <> 'OBJECT' THEN false ELSE CASE json_type(json_str, '$.accepted') WHEN 'BOOLEAN' THEN json_extract_string(json_str, '$.accepted') = 'true' WHEN 'BIGINT' THEN CAST(json_extract_string(json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(json_extract_string(json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'HUGEINT' THEN CAST(json_extract_string(json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(json_extract_string(json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'VARCHAR' THEN length(json_extract_string(json_str, '$.accepted')) > 0 WHEN 'ARRAY' THEN true WHEN 'OBJECT' THEN true ELSE false END END AS accepted
  FROM once WHERE operation_type = 'confirm_vote'
),
answered AS (
  SELECT o.id, arg_min(a.accepted, (a.moment, a.id)) AS accepted
  FROM orders o JOIN answers a
    ON a.delegator = o.delegator AND a.voter = o.voter AND a.moment > o.moment
   AND json_extract_string(a.json_str, '$.order_ref') = o.transaction_id
  GROUP BY o.id
)
SELECT delegator, author, count(*) AS votes, count(DISTINCT voter) AS voters, count(*) FILTER (WHERE voter = author) AS own_votes,
       sum(greatest(weight, 0)) AS upvote_weight, sum(greatest(-weight, 0)) AS downvote_weight
FROM (SELECT o.delegator, o.voter, json_extract_string(o.json_str, '$.author') AS author,
             CAST(json_extract_string(o.json_str, '$.weight') AS DOUBLE) AS weight
      FROM orders o JOIN answered a ON a.id = o.id
      WHERE a.accepted AND json_valid(o.json_str) AND json_type(o.json_str, '$.author') = 'VARCHAR'
        AND json_type(o.json_str, '$.weight') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'))
GROUP BY delegator, author
