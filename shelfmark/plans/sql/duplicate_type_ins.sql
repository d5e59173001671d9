-- Unrelated same-title entries printed as originals in one issue on the same or an unknown page.
SELECT r1.issue_id, e1.title, e1.id AS entry_id1, e2.id AS entry_id2
FROM magrefs r1 JOIN magrefs r2 ON r2.issue_id = r1.issue_id AND r2.entry_id > r1.entry_id
JOIN entries e1 ON e1.id = r1.entry_id JOIN entries e2 ON e2.id = r2.entry_id
WHERE r1.is_original = 1 AND r2.is_original = 1 AND e1.title = e2.title
  AND (r1.page = 0 OR r2.page = 0 OR r1.page = r2.page)
  AND NOT EXISTS (SELECT 1 FROM relations k WHERE (k.entry_id = e1.id AND k.original_id = e2.id)
                                              OR (k.entry_id = e2.id AND k.original_id = e1.id))
