-- Entries whose title key contains the keyed term 'dra' (case and accents ignored).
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
)
SELECT id, title FROM entries
WHERE id IN (SELECT entry_id FROM title_keys WHERE contains(replace(replace(replace(strip_accents(lower(entry_title)), 'æ', 'ae'), 'ø', 'o'), 'ł', 'l'), replace(replace(replace(strip_accents(lower('dra')), 'æ', 'ae'), 'ø', 'o'), 'ł', 'l')))
