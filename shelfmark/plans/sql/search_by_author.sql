-- Entries credited through the author bridge to a label whose name key contains 'dra'.
WITH name_keys AS (
WITH keyed AS (
  SELECT id AS label_id,
         regexp_replace(regexp_replace(lower(name), '[ \-.,"''/:!]', '', 'g'), '[\[\]]', '', 'g') AS k
  FROM cat_labels WHERE name IS NOT NULL
)
SELECT min(k) AS label_name, label_id
FROM keyed
GROUP BY label_id, replace(replace(replace(strip_accents(k), 'æ', 'ae'), 'ø', 'o'), 'ł', 'l')
), bridge AS (
WITH seeds AS (
  SELECT label_id, entry_id FROM authors
  UNION SELECT team_id, entry_id FROM authors WHERE team_id IS NOT NULL
)
SELECT DISTINCT label_id, entry_id FROM (
  SELECT label_id, entry_id FROM seeds
  UNION ALL SELECT l.from_id, s.entry_id FROM seeds s JOIN cat_labels l ON l.id = s.label_id WHERE l.from_id IS NOT NULL
  UNION ALL SELECT l.owner_id, s.entry_id FROM seeds s JOIN cat_labels l ON l.id = s.label_id WHERE l.owner_id IS NOT NULL
  UNION ALL SELECT x.id, s.entry_id FROM seeds s JOIN cat_labels x ON x.from_id = s.label_id
            WHERE x.labeltype_id IS NULL OR x.labeltype_id IN ('+', '-')
  UNION ALL SELECT x.id, s.entry_id FROM seeds s JOIN cat_labels x ON x.owner_id = s.label_id
            WHERE x.labeltype_id IS NULL OR x.labeltype_id IN ('+', '-')
) t
)
SELECT id, title FROM entries
WHERE id IN (SELECT b.entry_id FROM bridge b JOIN name_keys n ON n.label_id = b.label_id
             WHERE contains(replace(replace(replace(strip_accents(lower(n.label_name)), 'æ', 'ae'), 'ø', 'o'), 'ł', 'l'), replace(replace(replace(strip_accents(lower('dra')), 'æ', 'ae'), 'ø', 'o'), 'ł', 'l')))
