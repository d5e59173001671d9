-- Components of the undirected graph of owner and previous-name links, by reachability.
WITH RECURSIVE e AS (
  SELECT id AS a, owner_id AS b FROM cat_labels WHERE owner_id IS NOT NULL
  UNION SELECT owner_id, id FROM cat_labels WHERE owner_id IS NOT NULL
  UNION SELECT id, from_id FROM cat_labels WHERE from_id IS NOT NULL
  UNION SELECT from_id, id FROM cat_labels WHERE from_id IS NOT NULL
), reach(node, other) AS (
  SELECT a, a FROM e
  UNION
  SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other
)
SELECT node AS label_id, min(other) AS root_id, count(DISTINCT other) AS size
FROM reach GROUP BY node
