-- Per existing entry and magazine: review references without and with a review text, when both occur.
WITH r AS (
  SELECT m.entry_id, i.magazine_id, m.review_id FROM magrefs m JOIN issues i ON i.id = m.issue_id
  WHERE m.referencetype_id = 10 AND m.entry_id IN (SELECT id FROM entries)
)
SELECT entry_id, magazine_id, count(*) FILTER (WHERE review_id IS NULL) AS without_text,
       count(*) FILTER (WHERE review_id IS NOT NULL) AS with_text
FROM r GROUP BY entry_id, magazine_id
HAVING count(*) FILTER (WHERE review_id IS NULL) > 0 AND count(*) FILTER (WHERE review_id IS NOT NULL) > 0
