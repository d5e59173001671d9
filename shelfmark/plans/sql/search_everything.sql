-- One search box for the term 'dra': title, author and publisher matches with flags.
WITH title_keys AS (
WITH numerals(letters, digits) AS (
  VALUES ('II', '2'), ('III', '3'), ('IV', '4'), ('V', '5'), ('VI', '6'), ('VII', '7'), ('VIII', '8')
), texts AS (
  SELECT id AS entry_id, title AS t FROM entries WHERE title IS NOT NULL
  UNION ALL
  SELECT e.id, replace(e.title, ' ' || n.letters, ' ' || n.digits)
  FROM entries e, numerals n
  WHERE e.title IS NOT NULL AND regexp_matches(e.title, ' ' || n.letters || '([ ,:+]|$)')
  UNION ALL
  SELECT CASE WHEN entry_id IS NULL THEN container_id ELSE entry_id END, alias
  FROM contents WHERE alias IS NOT NULL
), keyed AS (
  SELECT entry_id,
         regexp_replace(replace(regexp_replace(lower(t), '[ \-.,"''/:!]', '', 'g'), '[sam]', ''),
                        '[\[\]]', '', 'g') AS k
  FROM texts
)
SELECT min(k) AS entry_title, entry_id
FROM keyed
GROUP BY entry_id, replace(replace(replace(strip_accents(k), 'æ', 'ae'), 'ø', 'o'), 'ł', 'l')
), name_keys AS (
WITH keyed AS (
  SELECT id AS label_id,
         regexp_replace(regexp_replace(lower(name), '[ \-.,"''/:!]', '', 'g'), '[\[\]]', '', 'g') AS k
  FROM cat_labels WHERE name IS NOT NULL
)
SELECT min(k) AS label_name, label_id
FROM keyed
GROUP BY label_id, replace(replace(replace(strip_accents(k), 'æ', 'ae'), 'ø', 'o'), 'ł', 'l')
), authored AS (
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
), published AS (
WITH seeds AS (
  SELECT label_id, entry_id FROM publishers
  UNION SELECT p.label_id, c.entry_id FROM contents c JOIN publishers p
        ON p.entry_id = c.container_id AND p.release_seq = 0
        WHERE c.is_original = 1 AND c.entry_id IS NOT NULL
  UNION SELECT label_id, container_id FROM contents WHERE label_id IS NOT NULL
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
), hit_labels AS (
  SELECT label_id FROM name_keys WHERE contains(replace(replace(replace(strip_accents(lower(label_name)), 'æ', 'ae'), 'ø', 'o'), 'ł', 'l'), replace(replace(replace(strip_accents(lower('dra')), 'æ', 'ae'), 'ø', 'o'), 'ł', 'l'))
), t AS (SELECT DISTINCT entry_id AS id FROM title_keys WHERE contains(replace(replace(replace(strip_accents(lower(entry_title)), 'æ', 'ae'), 'ø', 'o'), 'ł', 'l'), replace(replace(replace(strip_accents(lower('dra')), 'æ', 'ae'), 'ø', 'o'), 'ł', 'l'))),
a AS (SELECT DISTINCT entry_id AS id FROM authored WHERE label_id IN (SELECT label_id FROM hit_labels)),
p AS (SELECT DISTINCT entry_id AS id FROM published WHERE label_id IN (SELECT label_id FROM hit_labels))
SELECT e.id, e.title,
       e.id IN (SELECT id FROM t) AS by_title,
       e.id IN (SELECT id FROM a) AS by_author,
       e.id IN (SELECT id FROM p) AS by_publisher
FROM entries e
WHERE e.id IN (SELECT id FROM t) OR e.id IN (SELECT id FROM a) OR e.id IN (SELECT id FROM p)
