-- Deprecated entries without a duplicate relation or used as an original; duplicates not deprecated.
SELECT id, title, 'no_duplicate_relation' AS problem FROM entries e
WHERE availabletype_id = '*'
  AND NOT EXISTS (SELECT 1 FROM relations r WHERE r.relationtype_id = '*' AND r.entry_id = e.id)
UNION ALL
SELECT id, title, 'is_original' FROM entries e
WHERE availabletype_id = '*' AND EXISTS (SELECT 1 FROM relations r WHERE r.original_id = e.id)
UNION ALL
SELECT id, title, 'not_deprecated' FROM entries e
WHERE coalesce(availabletype_id, '') <> '*'
  AND EXISTS (SELECT 1 FROM relations r WHERE r.relationtype_id = '*' AND r.entry_id = e.id)
