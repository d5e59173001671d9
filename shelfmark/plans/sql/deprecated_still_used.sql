-- Deprecated entries referenced from credits, contents, references, other relations or downloads.
SELECT id, title FROM entries e WHERE availabletype_id = '*' AND (
  id IN (SELECT entry_id FROM authors) OR id IN (SELECT entry_id FROM publishers)
  OR id IN (SELECT entry_id FROM contents WHERE entry_id IS NOT NULL) OR id IN (SELECT container_id FROM contents)
  OR id IN (SELECT entry_id FROM magrefs WHERE entry_id IS NOT NULL)
  OR id IN (SELECT entry_id FROM relations WHERE relationtype_id <> '*') OR id IN (SELECT original_id FROM relations)
  OR id IN (SELECT entry_id FROM downloads))
