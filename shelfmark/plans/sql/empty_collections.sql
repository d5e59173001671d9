-- Compilation, covertape and collection genres that contain nothing.
SELECT id, title, genretype_id FROM entries e
WHERE (genretype_id IN (80, 81) OR genretype_id >= 110)
  AND NOT EXISTS (SELECT 1 FROM contents c WHERE c.container_id = e.id)
