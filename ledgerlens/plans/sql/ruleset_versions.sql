WITH v AS (
  SELECT delegator, voter, moment, id,
         row_number() OVER (PARTITION BY delegator, voter ORDER BY moment DESC, id DESC) AS n
  FROM operations WHERE operation_type = 'set_rules'
), c AS (
  SELECT *, row_number() OVER (PARTITION BY delegator, voter ORDER BY n) AS pick FROM v WHERE moment <= 80000000
)
SELECT delegator, voter, moment, id, n FROM c WHERE pick = 1
