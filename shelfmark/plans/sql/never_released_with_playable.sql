-- Playable, non-demo downloads of entries marked never released.
SELECT d.entry_id, d.id AS download_id, d.file_link
FROM downloads d
WHERE d.filetype_id IN (8, 10, 11, 17) AND d.is_demo = 0
  AND EXISTS (SELECT 1 FROM entries e WHERE e.id = d.entry_id AND e.availabletype_id = 'N')
