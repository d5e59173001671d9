-- Covertapes, e-magazines and issue-titled entries without an issue (deprecated ones excepted).
SELECT id, title FROM entries
WHERE issue_id IS NULL AND coalesce(availabletype_id, '') <> '*'
  AND (genretype_id IN (81, 82) OR contains(title, ' issue '))
