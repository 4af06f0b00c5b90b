WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY delegator, voter ORDER BY moment DESC, id DESC) AS pick
    FROM operations WHERE operation_type = 'set_rules'
  ) WHERE pick = 1
), granted AS (
  SELECT delegator, voter, id AS rules_id, moment AS rules_moment FROM current
  WHERE NOT coalesce(json_valid(json_str) AND json_type(json_str, '$.rulesets') = 'ARRAY' AND json_array_length(json_str, '$.rulesets') = 0, false)
), orders AS (
  SELECT delegator, voter, max("timestamp") AS last_voteorder_at FROM operations WHERE operation_type = 'send_voteorder' GROUP BY 1, 2
)
SELECT g.delegator, g.voter, g.rules_id, g.rules_moment, o.last_voteorder_at
FROM granted g LEFT JOIN orders o ON g.delegator = o.delegator AND g.voter = o.voter
WHERE o.last_voteorder_at IS NULL
   OR o.last_voteorder_at <= (SELECT max("timestamp") FROM operations) - INTERVAL 30 DAY
