-- Labels whose name key contains the keyed term 'dra' (case and accents ignored).
WITH name_keys AS (
WITH keyed AS (
  SELECT id AS label_id,
         regexp_replace(regexp_replace(lower(name), '[ \-.,"''/:!]', '', 'g'), '[\[\]]', '', 'g') AS k
  FROM cat_labels WHERE name IS NOT NULL
)
SELECT min(k) AS label_name, label_id
FROM keyed
GROUP BY label_id, replace(replace(replace(strip_accents(k), 'æ', 'ae'), 'ø', 'o'), 'ł', 'l')
)
SELECT id, name, labeltype_id FROM cat_labels
WHERE id IN (SELECT label_id FROM name_keys WHERE contains(replace(replace(replace(strip_accents(lower(label_name)), 'æ', 'ae'), 'ø', 'o'), 'ł', 'l'), replace(replace(replace(strip_accents(lower('dra')), 'æ', 'ae'), 'ø', 'o'), 'ł', 'l')))
