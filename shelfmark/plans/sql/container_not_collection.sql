-- Containers that do not contain themselves and whose genre is missing or below 80.
SELECT id, title, genretype_id FROM entries e
WHERE EXISTS (SELECT 1 FROM contents c WHERE c.container_id = e.id)
  AND NOT EXISTS (SELECT 1 FROM contents c WHERE c.container_id = e.id AND c.entry_id = e.id)
  AND (e.genretype_id IS NULL OR e.genretype_id < 80)
