-- Recovered entries lacking a playable, non-demo download.
SELECT id, title FROM entries e
WHERE availabletype_id = 'R'
  AND NOT EXISTS (SELECT 1 FROM downloads d WHERE d.entry_id = e.id AND d.filetype_id IN (8, 10, 11, 17)
                  AND d.is_demo = 0)
