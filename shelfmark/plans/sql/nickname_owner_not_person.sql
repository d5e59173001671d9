-- Nicknames whose existing owner is typed as something other than a person.
SELECT n.id, n.name, n.owner_id, o.labeltype_id AS owner_type
FROM cat_labels n JOIN cat_labels o ON o.id = n.owner_id
WHERE n.labeltype_id = '-' AND o.labeltype_id IS NOT NULL AND o.labeltype_id <> '+'
