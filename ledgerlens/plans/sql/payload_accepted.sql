SELECT id, CASE WHEN NOT coalesce(json_valid(json_str), false) THEN false WHEN json_type(json_str) <> 'OBJECT' THEN false ELSE CASE json_type(json_str, '$.accepted') WHEN 'BOOLEAN' THEN json_extract_string(json_str, '$.accepted') = 'true' WHEN 'BIGINT' THEN CAST(json_extract_string(json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(json_extract_string(json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'HUGEINT' THEN CAST(json_extract_string(json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(json_extract_string(json_str, '$.accepted') AS DOUBLE) <> 0 WHEN 'VARCHAR' THEN length(json_extract_string(json_str, '$.accepted')) > 0 WHEN 'ARRAY' THEN true WHEN 'OBJECT' THEN true ELSE false END END AS accepted FROM operations WHERE operation_type = 'confirm_vote'
