-- Entries first published in more than one place (contents once, plus distinct magazines).
WITH n AS (
  SELECT e.id, e.title,
         (CASE WHEN EXISTS (SELECT 1 FROM contents c WHERE c.entry_id = e.id AND c.is_original = 1) THEN 1 ELSE 0 END)
         + (SELECT count(DISTINCT i.magazine_id) FROM magrefs r JOIN issues i ON i.id = r.issue_id
            WHERE r.entry_id = e.id AND r.is_original = 1) AS origins
  FROM entries e
)
SELECT id, title, CAST(origins AS BIGINT) AS origins FROM n WHERE origins > 1
