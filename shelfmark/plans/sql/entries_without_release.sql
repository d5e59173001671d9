-- Entries with no release row.
SELECT id, title FROM entries e
WHERE NOT EXISTS (SELECT 1 FROM releases r WHERE r.entry_id = e.id)
