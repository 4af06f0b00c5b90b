WITH cur AS (SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS pick FROM properties_log) WHERE pick = 1), p AS (
  SELECT
    (SELECT TRY_CAST(nullif(regexp_extract(value, '^\s*(\d+)', 1), '') AS BIGINT) FROM cur WHERE key = 'lag') AS lag,
    (SELECT TRY_CAST(nullif(trim(value), '') AS TIMESTAMPTZ) FROM cur WHERE key = 'lag_update_time') AS lag_update_time,
    (SELECT CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY' THEN json_array_length(value) END FROM cur WHERE key = 'block_sources') AS sources,
    (SELECT TRY_CAST(nullif(regexp_extract(value, '^\s*(\d+)', 1), '') AS BIGINT) FROM cur WHERE key = 'last_processed_block') AS cursor,
    (SELECT max(written_at) FROM properties_log) AS now,
    (SELECT max(block_num) FROM chain_blocks) AS head
)
SELECT 'freshness' AS "check", (epoch_us(now) - epoch_us(lag_update_time)) / 1000000.0 AS observed, 300.0::DOUBLE AS threshold, coalesce((epoch_us(now) - epoch_us(lag_update_time)) / 1000000.0 < 300, false) AS passed FROM p
