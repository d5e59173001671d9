-- Pairs of author rows of one entry: a label with its owner, or two nicknames of one owner.
SELECT a1.entry_id, b1.id AS label_id, b2.id AS other_label_id
FROM authors a1
JOIN authors a2 ON a2.entry_id = a1.entry_id
JOIN cat_labels b1 ON b1.id = a1.label_id
JOIN cat_labels b2 ON b2.id = a2.label_id
WHERE b1.owner_id = b2.id
   OR (b1.id < b2.id AND b1.labeltype_id = '-' AND b2.labeltype_id = '-'
       AND b1.owner_id IS NOT NULL AND b1.owner_id = b2.owner_id)
