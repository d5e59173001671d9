-- Content rows above program 1 whose predecessor on the same medium and side is missing.
SELECT c.container_id, c.media_seq, c.media_side, CAST(c.prog_seq - 1 AS SMALLINT) AS missing_seq
FROM contents c
WHERE c.prog_seq > 1
  AND NOT EXISTS (SELECT 1 FROM contents b WHERE b.container_id = c.container_id AND b.media_seq = c.media_seq
                  AND b.media_side = c.media_side AND b.prog_seq = c.prog_seq - 1)
