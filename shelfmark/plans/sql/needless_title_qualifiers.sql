-- Entry titles ending in " [digits]" whose trimmed stem starts no other entry's title.
SELECT e1.id, e1.title
FROM entries e1
WHERE regexp_matches(e1.title, ' \[[0-9]+\]$')
  AND NOT EXISTS (SELECT 1 FROM entries e2
                  WHERE e2.id <> e1.id AND starts_with(e2.title, trim(split_part(e1.title, '[', 1), ' ')))
