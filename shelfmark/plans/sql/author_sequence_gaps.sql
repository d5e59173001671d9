-- Author rows above position 1 whose direct predecessor is missing.
SELECT a.entry_id, CAST(a.author_seq - 1 AS SMALLINT) AS missing_seq
FROM authors a
WHERE a.author_seq > 1
  AND NOT EXISTS (SELECT 1 FROM authors b WHERE b.entry_id = a.entry_id AND b.author_seq = a.author_seq - 1)
