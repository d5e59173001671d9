-- Magazines with a link mask and no issues.
SELECT id, name FROM magazines m
WHERE link_mask IS NOT NULL AND NOT EXISTS (SELECT 1 FROM issues i WHERE i.magazine_id = m.id)
