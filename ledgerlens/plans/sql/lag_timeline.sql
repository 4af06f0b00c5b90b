SELECT l.seq, l.written_at,
       TRY_CAST(nullif(regexp_extract(l.value, '^\s*(\d+)', 1), '') AS BIGINT) AS lag,
       (SELECT CASE b.value WHEN 'true' THEN true WHEN 'false' THEN false END
        FROM properties_log b WHERE b.key = 'buffering' AND b.seq < l.seq ORDER BY b.seq DESC LIMIT 1) AS buffering
FROM properties_log l WHERE l.key = 'lag'
