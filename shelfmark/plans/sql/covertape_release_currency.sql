-- Releases of covertapes that carry a currency.
SELECT r.entry_id, r.release_seq, r.currency_id
FROM releases r
WHERE r.currency_id IS NOT NULL AND EXISTS (SELECT 1 FROM entries e WHERE e.id = r.entry_id AND e.genretype_id = 81)
