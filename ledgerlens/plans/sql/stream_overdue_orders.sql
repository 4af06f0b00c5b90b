WITH once AS (SELECT DISTINCT * FROM linked_operations)
SELECT o.id, o.transaction_id, o.delegator, o.voter, o."timestamp", o."timestamp" + INTERVAL 600 SECOND AS due_at
FROM once o
WHERE o.operation_type = 'send_voteorder'
  AND o."timestamp" + INTERVAL 600 SECOND < (SELECT max("timestamp") FROM linked_operations)
  AND NOT EXISTS (
    SELECT 1 FROM once a
    WHERE a.operation_type = 'confirm_vote' AND a.delegator = o.delegator AND a.voter = o.voter
      AND json_extract_string(a.json_str, '$.order_ref') = o.transaction_id
      AND a.moment > o.moment AND a."timestamp" <= o."timestamp" + INTERVAL 600 SECOND
  )
