-- Entries tied to an issue whose genre is neither covertape nor e-magazine.
SELECT id, title, genretype_id FROM entries
WHERE issue_id IS NOT NULL AND (genretype_id IS NULL OR genretype_id NOT IN (81, 82))
