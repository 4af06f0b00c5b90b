SELECT 'delegator' AS kind, delegator, '' AS voter, count(*) AS operations_count, max(moment) AS latest_moment, min(moment) AS first_moment,
       max("timestamp") AS latest_timestamp, min("timestamp") AS first_timestamp, count(DISTINCT voter) AS counterparties,
       count(*) FILTER (WHERE operation_type = 'send_voteorder') AS voteorders,
       count(*) FILTER (WHERE operation_type = 'confirm_vote') AS confirmed_voteorders,
       max(moment) FILTER (WHERE operation_type = 'send_voteorder') AS last_voteorder,
       max(moment) FILTER (WHERE operation_type = 'confirm_vote') AS last_confirmation
FROM operations GROUP BY delegator
UNION ALL
SELECT 'voter', '', voter, count(*) AS operations_count, max(moment) AS latest_moment, min(moment) AS first_moment,
       max("timestamp") AS latest_timestamp, min("timestamp") AS first_timestamp, count(DISTINCT delegator) AS counterparties,
       count(*) FILTER (WHERE operation_type = 'send_voteorder') AS voteorders,
       count(*) FILTER (WHERE operation_type = 'confirm_vote') AS confirmed_voteorders,
       max(moment) FILTER (WHERE operation_type = 'send_voteorder') AS last_voteorder,
       max(moment) FILTER (WHERE operation_type = 'confirm_vote') AS last_confirmation
FROM operations GROUP BY voter
UNION ALL
SELECT 'pair', delegator, voter, count(*) AS operations_count, max(moment) AS latest_moment, min(moment) AS first_moment,
       max("timestamp") AS latest_timestamp, min("timestamp") AS first_timestamp, NULL AS counterparties,
       count(*) FILTER (WHERE operation_type = 'send_voteorder') AS voteorders,
       count(*) FILTER (WHERE operation_type = 'confirm_vote') AS confirmed_voteorders,
       max(moment) FILTER (WHERE operation_type = 'send_voteorder') AS last_voteorder,
       max(moment) FILTER (WHERE operation_type = 'confirm_vote') AS last_confirmation
FROM operations GROUP BY delegator, voter
