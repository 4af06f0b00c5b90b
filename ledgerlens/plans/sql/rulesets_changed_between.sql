WITH v AS (
  SELECT delegator, voter, id, moment FROM operations WHERE operation_type = 'set_rules'
), b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY delegator, voter ORDER BY moment DESC, id DESC) AS pick
                 FROM v WHERE moment <= 78000000) WHERE pick = 1
), a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY delegator, voter ORDER BY moment DESC, id DESC) AS pick
                 FROM v WHERE moment <= 80000000) WHERE pick = 1
)
SELECT a.delegator, a.voter, b.id AS before_id, b.moment AS before_moment, a.id AS after_id, a.moment AS after_moment
FROM a LEFT JOIN b ON a.delegator = b.delegator AND a.voter = b.voter
WHERE b.id IS NULL OR b.id <> a.id
