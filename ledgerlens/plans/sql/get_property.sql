SELECT key, value
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS pick FROM properties_log)
WHERE pick = 1 AND key IN ('lag', 'last_processed_block', 'no_such_key')
