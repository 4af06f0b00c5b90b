WITH RECURSIVE nodes AS MATERIALIZED (SELECT DISTINCT block_num, block_id, previous FROM chain_blocks),
links AS MATERIALIZED (
  SELECT c.block_num, c.block_id, c.previous, p.previous AS parent_previous, p.block_id IS NOT NULL AS linked
  FROM nodes c LEFT JOIN nodes p ON p.block_num = c.block_num - 1 AND p.block_id = c.previous
),
depths AS (
  SELECT DISTINCT block_num, block_id, previous, 1 AS depth FROM links WHERE NOT linked
  UNION
  SELECT c.block_num, c.block_id, c.previous, d.depth + 1
  FROM links c JOIN depths d ON d.block_num = c.block_num - 1 AND d.block_id = c.previous AND d.previous = c.parent_previous
),
ranked AS MATERIALIZED (
  SELECT n.*, (-max(depth), n.block_id, n.previous) AS rank,
         n.previous IN (SELECT block_id FROM nodes p WHERE p.block_num = n.block_num - 1) AS linked
  FROM nodes n JOIN depths d ON d.block_num = n.block_num AND d.block_id = n.block_id AND d.previous = n.previous
  GROUP BY n.block_num, n.block_id, n.previous
),
below AS MATERIALIZED (SELECT block_num, lag(block_num) OVER (ORDER BY block_num) AS lower FROM (SELECT DISTINCT block_num FROM nodes)),
steps AS MATERIALIZED (
  SELECT c.block_num, c.block_id, c.previous, b.lower, arg_min(p.block_id, p.rank) AS next_id, arg_min(p.previous, p.rank) AS next_previous
  FROM ranked c JOIN below b ON b.block_num = c.block_num
  JOIN ranked p ON p.block_num = b.lower AND (NOT c.linked OR p.block_id = c.previous)
  GROUP BY c.block_num, c.block_id, c.previous, b.lower
),
walk AS (
  (SELECT block_num, block_id, previous FROM ranked ORDER BY block_num DESC, rank LIMIT 1)
  UNION ALL
  SELECT s.lower, s.next_id, s.next_previous
  FROM walk w JOIN steps s ON s.block_num = w.block_num AND s.block_id = w.block_id AND s.previous = w.previous
)
SELECT w.block_num, w.block_id, w.previous, r.linked
FROM walk w JOIN ranked r ON r.block_num = w.block_num AND r.block_id = w.block_id AND r.previous = w.previous
