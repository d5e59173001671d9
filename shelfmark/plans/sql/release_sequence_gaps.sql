-- Release rows above position 0 whose direct predecessor is missing.
SELECT r.entry_id, CAST(r.release_seq - 1 AS SMALLINT) AS missing_seq
FROM releases r
WHERE r.release_seq > 0
  AND NOT EXISTS (SELECT 1 FROM releases b WHERE b.entry_id = r.entry_id AND b.release_seq = r.release_seq - 1)
