-- Release-0 downloads with ')' in the path for entries with ids 2,000,000 to 3,000,000.
SELECT d.entry_id, d.id AS download_id, d.file_link FROM downloads d
WHERE d.release_seq = 0 AND contains(d.file_link, ')')
  AND EXISTS (SELECT 1 FROM entries e WHERE e.id = d.entry_id AND e.id BETWEEN 2000000 AND 3000000)
