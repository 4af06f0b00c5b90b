SELECT id, any_value(block_num) AS block_num, count(*) AS copies FROM operations GROUP BY id HAVING count(*) > 1
