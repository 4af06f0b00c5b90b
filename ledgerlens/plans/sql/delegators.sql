SELECT delegator, count(*) AS operations_count, max(moment) AS latest_moment, min(moment) AS first_moment,
       max("timestamp") AS latest_timestamp, min("timestamp") AS first_timestamp, count(DISTINCT voter) AS voters_count,
       count(*) FILTER (WHERE operation_type = 'send_voteorder') AS voteorders,
       count(*) FILTER (WHERE operation_type = 'confirm_vote') AS confirmed_voteorders,
       max(moment) FILTER (WHERE operation_type = 'send_voteorder') AS last_voteorder,
       max(moment) FILTER (WHERE operation_type = 'confirm_vote') AS last_confirmation
FROM operations
GROUP BY delegator
