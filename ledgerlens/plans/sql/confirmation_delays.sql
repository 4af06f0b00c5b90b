WITH once AS (SELECT DISTINCT * FROM linked_operations),
orders AS (SELECT * FROM once WHERE operation_type = 'send_voteorder'),
answered AS (
  SELECT o.id, o.delegator,
         epoch_us(arg_min(a."timestamp", (a.moment, a.id))) - epoch_us(any_value(o."timestamp")) AS delay
  FROM orders o LEFT JOIN once a
    ON a.operation_type = 'confirm_vote' AND a.delegator = o.delegator AND a.voter = o.voter
   AND json_extract_string(a.json_str, '$.order_ref') = o.transaction_id AND a.moment > o.moment
  GROUP BY o.id, o.delegator
)
SELECT delegator, count(*) AS orders, count(delay) AS answered,
       quantile_disc(delay, 0.5) / 1e6 AS median_seconds, quantile_disc(delay, 0.95) / 1e6 AS p95_seconds,
       max(delay) / 1e6 AS slowest_seconds
FROM answered GROUP BY delegator
