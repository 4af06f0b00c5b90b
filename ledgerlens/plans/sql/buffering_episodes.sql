WITH b AS (
  SELECT seq, written_at, coalesce(value = 'true', false) AS is_on, row_number() OVER (ORDER BY seq) AS pos
  FROM properties_log WHERE key = 'buffering'
), t AS (
  SELECT *, pos - row_number() OVER (ORDER BY seq) AS run FROM b WHERE is_on
)
SELECT min(seq) AS start_seq, max(seq) AS end_seq, arg_min(written_at, seq) AS started,
       arg_max(written_at, seq) AS ended, count(*) AS readings
FROM t GROUP BY run
