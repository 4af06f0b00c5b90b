SELECT count(*) AS count FROM operations
