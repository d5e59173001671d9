-- Label names ending in " [digits]" whose trimmed stem starts no other label's name.
SELECT b1.id, b1.name
FROM cat_labels b1
WHERE regexp_matches(b1.name, ' \[[0-9]+\]$')
  AND NOT EXISTS (SELECT 1 FROM cat_labels b2
                  WHERE b2.id <> b1.id AND starts_with(b2.name, trim(split_part(b1.name, '[', 1), ' ')))
