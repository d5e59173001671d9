-- Pairs of an 'h' and a 't' relation between the same two entries.
SELECT h.entry_id, h.original_id
FROM relations h JOIN relations t ON t.entry_id = h.entry_id AND t.original_id = h.original_id
WHERE h.relationtype_id = 'h' AND t.relationtype_id = 't'
