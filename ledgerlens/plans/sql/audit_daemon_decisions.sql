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
),
ruled AS (
  SELECT o.id, max_by(r.id, (r.moment, r.id)) AS ruleset_id,
         json_extract(max_by(r.json_str, (r.moment, r.id)), '$.rulesets[*]') AS rulesets
  FROM orders o JOIN once r
    ON r.operation_type = 'set_rules' AND r.delegator = o.delegator AND r.voter = o.voter AND r.moment <= o.moment
  GROUP BY o.id
),
named AS (
  SELECT o.id, o.delegator, o.voter, r.ruleset_id, r.rulesets,
         CAST(json_extract_string(o.json_str, '$.weight') AS DOUBLE) AS weight,
         json_extract_string(o.json_str, '$.author') AS author,
         (SELECT first(e ORDER BY i) FROM (SELECT unnest(r.rulesets) AS e, generate_subscripts(r.rulesets, 1) AS i)
          WHERE e->>'name' = json_extract_string(o.json_str, '$.rulesetName')) AS entry
  FROM orders o LEFT JOIN ruled r ON r.id = o.id
),
broken AS (
  SELECT id,
         bool_or(kind = 'weight' AND (mode = 'upvote' AND weight < 0 OR mode = 'downvote' AND weight > 0
                 OR abs(weight) < low OR abs(weight) > high)) AS by_weight,
         bool_or(kind = 'authors' AND (mode = 'allow' AND NOT list_contains(authors, author)
                 OR mode = 'deny' AND list_contains(authors, author))) AS by_author
  FROM (SELECT id, weight, author, rule->>'rule' AS kind, rule->>'mode' AS mode, CAST(rule->>'min' AS DOUBLE) AS low,
               CAST(rule->>'max' AS DOUBLE) AS high, json_extract_string(rule, '$.authors[*]') AS authors
        FROM (SELECT id, weight, author, unnest(json_extract(entry, '$.rules[*]')) AS rule FROM named))
  GROUP BY id
)
SELECT n.id, n.delegator, n.voter, n.ruleset_id,
       CASE WHEN coalesce(len(n.rulesets), 0) = 0 THEN 'no_rules' WHEN n.entry IS NULL THEN 'unknown_ruleset'
            WHEN b.by_weight THEN 'weight' WHEN b.by_author THEN 'author' ELSE 'allowed' END AS verdict,
       a.accepted
FROM named n LEFT JOIN broken b ON b.id = n.id LEFT JOIN answered a ON a.id = n.id
