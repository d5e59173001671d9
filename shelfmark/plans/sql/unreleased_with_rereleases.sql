-- Re-releases of entries marked never released or recovered.
SELECT r.entry_id, r.release_seq, e.availabletype_id
FROM releases r JOIN entries e ON e.id = r.entry_id
WHERE r.release_seq > 0 AND e.availabletype_id IN ('N', 'R')
