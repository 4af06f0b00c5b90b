SELECT kind, delegator, voter, id, moment, voter_of_row FROM (
  SELECT 'rules' AS kind, delegator, voter, id, moment, voter AS voter_of_row,
         row_number() OVER (PARTITION BY delegator, voter ORDER BY moment DESC, id DESC) AS pick
  FROM operations WHERE operation_type = 'set_rules'
  UNION ALL
  SELECT 'confirmation', delegator, '', id, moment, voter,
         row_number() OVER (PARTITION BY delegator ORDER BY moment DESC, id DESC)
  FROM operations WHERE operation_type = 'confirm_vote'
) WHERE pick = 1
