SELECT delegator, voter, moment AS valid_from,
       lead(moment) OVER (PARTITION BY delegator, voter ORDER BY moment) AS valid_until, id, json_str
FROM (SELECT delegator, voter, moment, max(id) AS id, arg_max(json_str, id) AS json_str
      FROM operations WHERE operation_type = 'set_rules' GROUP BY delegator, voter, moment)
