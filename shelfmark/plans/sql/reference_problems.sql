-- References without a subject, or on a page before the issue's cover.
SELECT id AS magref_id, issue_id, page, 'no_subject' AS problem FROM magrefs
WHERE entry_id IS NULL AND label_id IS NULL AND topic_id IS NULL
UNION ALL
SELECT r.id, r.issue_id, r.page, 'before_cover' FROM magrefs r JOIN issues i ON i.id = r.issue_id
WHERE i.cover_page IS NOT NULL AND r.page < i.cover_page
