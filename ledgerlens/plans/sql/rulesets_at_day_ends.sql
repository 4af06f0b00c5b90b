WITH bounds AS (
  SELECT min(CAST("timestamp" AT TIME ZONE 'UTC' AS DATE)) AS lo, max(CAST("timestamp" AT TIME ZONE 'UTC' AS DATE)) AS hi FROM operations
), days AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
), cuts AS (
  SELECT d.day, max(o.moment) AS cut
  FROM days d JOIN operations o ON o."timestamp" < (CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY) AT TIME ZONE 'UTC'
  GROUP BY d.day
), v AS (
  SELECT delegator, voter, id, moment, json_str FROM operations WHERE operation_type = 'set_rules'
), r AS (
  SELECT c.day, v.*, row_number() OVER (PARTITION BY c.day, v.delegator, v.voter ORDER BY v.moment DESC, v.id DESC) AS pick
  FROM cuts c JOIN v ON v.moment <= c.cut
)
SELECT day, delegator, voter, id, moment,
       coalesce(json_valid(json_str) AND json_type(json_str, '$.rulesets') = 'ARRAY' AND json_array_length(json_str, '$.rulesets') = 0, false) AS empty
FROM r WHERE pick = 1
