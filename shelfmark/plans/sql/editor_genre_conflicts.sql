-- Genre-52 entries with an 'e' relation, and genre-53 entries without one.
SELECT id, title, genretype_id, 'editor_misclassified' AS problem FROM entries e
WHERE genretype_id = 52 AND EXISTS (SELECT 1 FROM relations r WHERE r.entry_id = e.id AND r.relationtype_id = 'e')
UNION ALL
SELECT id, title, genretype_id, 'editor_without_game' FROM entries e
WHERE genretype_id = 53 AND NOT EXISTS (SELECT 1 FROM relations r WHERE r.entry_id = e.id AND r.relationtype_id = 'e')
