WITH p AS (
  SELECT *, row_number() OVER () AS probe FROM operations WHERE operation_type = 'send_voteorder'
), v AS (
  SELECT delegator, voter, id, moment, json_str FROM operations WHERE operation_type = 'set_rules'
), m AS (
  SELECT p.*, v.id AS ruleset_id, v.moment AS ruleset_moment, v.json_str AS ruleset_json,
         row_number() OVER (PARTITION BY p.probe ORDER BY v.moment DESC NULLS LAST, v.id DESC NULLS LAST) AS pick
  FROM p LEFT JOIN v ON p.delegator = v.delegator AND p.voter = v.voter AND v.moment <= p.moment
)
SELECT id, block_num, transaction_num, transaction_id, "timestamp", moment, voter, delegator, operation_type, json_str,
       ruleset_id, ruleset_moment, ruleset_json
FROM m WHERE pick = 1
