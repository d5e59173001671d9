-- Relations matched by one running the other way, both entries existing.
SELECT r1.entry_id, r1.original_id, r1.relationtype_id
FROM relations r1 JOIN relations r2 ON r2.entry_id = r1.original_id AND r2.original_id = r1.entry_id
WHERE r1.entry_id IN (SELECT id FROM entries) AND r1.original_id IN (SELECT id FROM entries)
