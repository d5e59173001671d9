-- Per entry in the reference index: references, reviews and distinct magazines.
WITH refs AS (
SELECT DISTINCT entry_id, magref_id FROM (
  SELECT entry_id, id AS magref_id FROM magrefs WHERE entry_id IS NOT NULL
  UNION ALL SELECT c.entry_id, r.id FROM magrefs r JOIN contents c ON c.container_id = r.entry_id
            WHERE c.entry_id IS NOT NULL
  UNION ALL SELECT c.container_id, r.id FROM magrefs r JOIN contents c ON c.entry_id = r.entry_id
  UNION ALL SELECT e.id, r.id FROM magrefs r JOIN entries e ON e.issue_id = r.issue_id
            WHERE r.referencetype_id = 21 AND e.genretype_id = 81
) t
)
SELECT x.entry_id, count(DISTINCT x.magref_id) AS refs,
       count(DISTINCT CASE WHEN r.referencetype_id = 10 THEN x.magref_id END) AS reviews,
       count(DISTINCT i.magazine_id) AS magazines
FROM refs x JOIN magrefs r ON r.id = x.magref_id LEFT JOIN issues i ON i.id = r.issue_id
GROUP BY x.entry_id
