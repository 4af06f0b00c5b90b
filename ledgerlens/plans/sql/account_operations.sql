WITH w AS (SELECT DISTINCT lower(regexp_replace(account, '^\s+|\s+$', '', 'g')) AS name FROM watchlist)
SELECT id, block_num, transaction_num, transaction_id, "timestamp", moment, voter, delegator, operation_type, json_str FROM operations
WHERE lower(regexp_replace(delegator, '^\s+|\s+$', '', 'g')) IN (SELECT name FROM w)
   OR lower(regexp_replace(voter, '^\s+|\s+$', '', 'g')) IN (SELECT name FROM w)
