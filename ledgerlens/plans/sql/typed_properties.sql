WITH cur AS (
  SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS pick FROM properties_log) WHERE pick = 1
), v AS (
  SELECT
    (SELECT value FROM cur WHERE key = 'db_initialization') AS db_initialization,
    (SELECT value FROM cur WHERE key = 'block_sources') AS block_sources,
    (SELECT value FROM cur WHERE key = 'last_processed_block') AS last_processed_block,
    (SELECT value FROM cur WHERE key = 'lag') AS lag,
    (SELECT value FROM cur WHERE key = 'lag_update_time') AS lag_update_time,
    (SELECT value FROM cur WHERE key = 'lag_description') AS lag_description,
    (SELECT value FROM cur WHERE key = 'buffering') AS buffering
)
SELECT
  CASE WHEN trim(db_initialization) <> '' THEN db_initialization END AS db_initialization,
  CASE WHEN coalesce(json_valid(block_sources) AND json_type(block_sources) = 'ARRAY', false)
       THEN json_transform(block_sources, '["VARCHAR"]') END AS block_sources,
  TRY_CAST(nullif(regexp_extract(last_processed_block, '^\s*(\d+)', 1), '') AS BIGINT) AS last_processed_block,
  TRY_CAST(nullif(regexp_extract(lag, '^\s*(\d+)', 1), '') AS BIGINT) AS lag,
  TRY_CAST(nullif(trim(lag_update_time), '') AS TIMESTAMPTZ) AS lag_update_time,
  CASE WHEN trim(lag_description) <> '' THEN lag_description END AS lag_description,
  CASE buffering WHEN 'true' THEN true WHEN 'false' THEN false END AS buffering
FROM v
