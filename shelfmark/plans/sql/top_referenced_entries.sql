-- Per magazine, the entries whose reference count ranks in the top 10 (ties share a rank).
WITH counts AS (
  SELECT i.magazine_id, r.entry_id, count(DISTINCT r.id) AS refs
  FROM magrefs r JOIN issues i ON i.id = r.issue_id
  WHERE r.entry_id IS NOT NULL
  GROUP BY i.magazine_id, r.entry_id
), ranked AS (
  SELECT c.*, CAST(1 + (SELECT count(*) FROM counts o WHERE o.magazine_id = c.magazine_id AND o.refs > c.refs)
                   AS INTEGER) AS rank
  FROM counts c
)
SELECT magazine_id, entry_id, refs, rank FROM ranked WHERE rank <= 10
