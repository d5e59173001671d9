-- Publisher rows above position 1 whose predecessor in the same release is missing.
SELECT p.entry_id, p.release_seq, CAST(p.publisher_seq - 1 AS SMALLINT) AS missing_seq
FROM publishers p
WHERE p.publisher_seq > 1
  AND NOT EXISTS (SELECT 1 FROM publishers b WHERE b.entry_id = p.entry_id AND b.release_seq = p.release_seq
                  AND b.publisher_seq = p.publisher_seq - 1)
