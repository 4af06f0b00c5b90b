SELECT delegator, voter, id, moment
FROM (
  SELECT *, row_number() OVER (PARTITION BY delegator, voter ORDER BY moment DESC, id DESC) AS pick
  FROM operations WHERE operation_type = 'set_rules'
)
WHERE pick = 1 AND coalesce(json_valid(json_str) AND json_type(json_str, '$.rulesets') = 'ARRAY' AND json_array_length(json_str, '$.rulesets') = 0, false)
