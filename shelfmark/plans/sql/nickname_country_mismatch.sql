-- Nicknames whose country differs from their owner's.
SELECT n.id, n.country_id, n.owner_id, o.country_id AS owner_country
FROM cat_labels n JOIN cat_labels o ON o.id = n.owner_id
WHERE n.labeltype_id = '-' AND n.country_id IS NOT NULL AND o.country_id IS NOT NULL
  AND n.country_id <> o.country_id
