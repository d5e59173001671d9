-- Misplaced, unplaced and missing members of tags.
WITH m AS (
  SELECT id, name, tagtype_id AS t, x.entry_id, x.category, x.member_seq AS seq
  FROM (SELECT id, name, tagtype_id, unnest(members) AS x FROM tags)
)
SELECT 'missing_position' AS problem, id AS tag_id, entry_id, name AS tag_name FROM m WHERE t = 'S' AND seq IS NULL
UNION
SELECT 'skipped_position', id, entry_id, name FROM m
WHERE t = 'S' AND seq > 1 AND NOT EXISTS (SELECT 1 FROM m p WHERE p.id = m.id AND p.t = 'S' AND p.seq = m.seq - 1)
UNION
SELECT 'position_outside_series', id, entry_id, name FROM m
WHERE seq IS NOT NULL AND (t IS NULL OR t NOT IN ('S', 'C', 'D'))
UNION
SELECT 'missing_category', id, entry_id, name FROM m WHERE t = 'D' AND category IS NULL
UNION
SELECT 'single_entry', id, min(entry_id), name FROM m WHERE t IN ('S', 'U')
GROUP BY id, name HAVING min(entry_id) = max(entry_id) AND count(entry_id) = count(*)
UNION
SELECT 'no_members', id, NULL, name FROM tags WHERE members IS NULL OR len(members) = 0
