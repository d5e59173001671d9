-- Magazines and labels with exactly the same name.
SELECT m.id AS magazine_id, b.id AS label_id, m.name FROM magazines m JOIN cat_labels b ON b.name = m.name
