-- Magazines whose type disagrees with having an e-magazine entry, and masked e-magazines.
WITH m AS (
  SELECT g.*, EXISTS (SELECT 1 FROM issues i JOIN entries e ON e.issue_id = i.id
                      WHERE i.magazine_id = g.id AND e.genretype_id = 82) AS has_entry
  FROM magazines g
)
SELECT id AS magazine_id, name, 'e_without_entry' AS problem FROM m WHERE magtype_id = 'E' AND NOT has_entry
UNION ALL
SELECT id, name, 'entry_not_e' FROM m WHERE has_entry AND coalesce(magtype_id, '') <> 'E'
UNION ALL
SELECT id, name, 'e_with_mask' FROM m WHERE has_entry AND (link_mask IS NOT NULL OR archive_mask IS NOT NULL)
