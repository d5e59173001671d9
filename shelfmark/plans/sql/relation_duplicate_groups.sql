-- Components of the undirected graph of duplicate relations, by reachability.
WITH RECURSIVE e AS (
  SELECT entry_id AS a, original_id AS b FROM relations WHERE relationtype_id = '*'
  UNION SELECT original_id, entry_id FROM relations WHERE relationtype_id = '*'
), reach(node, other) AS (
  SELECT a, a FROM e
  UNION
  SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other
)
SELECT node AS entry_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reach GROUP BY node
