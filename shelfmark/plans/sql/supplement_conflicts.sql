-- Supplements that differ from their existing parent, or whose parent has a parent.
SELECT i.id AS issue_id, i.parent_id, 'mismatch' AS kind
FROM issues i JOIN issues p ON p.id = i.parent_id
WHERE i.magazine_id IS DISTINCT FROM p.magazine_id OR i.label_id IS DISTINCT FROM p.label_id
   OR i.label2_id IS DISTINCT FROM p.label2_id OR i.date_year IS DISTINCT FROM p.date_year
   OR i.date_month IS DISTINCT FROM p.date_month OR i.date_day IS DISTINCT FROM p.date_day
   OR i.volume IS DISTINCT FROM p.volume OR i.number IS DISTINCT FROM p.number
   OR i.special IS DISTINCT FROM p.special
UNION ALL
SELECT i.id, i.parent_id, 'nested' FROM issues i JOIN issues p ON p.id = i.parent_id
WHERE p.parent_id IS NOT NULL
