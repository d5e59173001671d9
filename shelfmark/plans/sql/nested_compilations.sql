-- Content rows where both the item and its container are compilations.
SELECT c.entry_id, c.container_id
FROM contents c
WHERE c.entry_id IN (SELECT id FROM entries WHERE genretype_id IN (80, 111, 112, 113, 114))
  AND c.container_id IN (SELECT id FROM entries WHERE genretype_id IN (80, 111, 112, 113, 114))
