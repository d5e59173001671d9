-- Credits inside a team whose author is typed as neither person nor nickname.
SELECT a.entry_id, a.author_seq, a.label_id, b.labeltype_id AS label_type
FROM authors a JOIN cat_labels b ON b.id = a.label_id
WHERE a.team_id IS NOT NULL AND b.labeltype_id IS NOT NULL AND b.labeltype_id NOT IN ('+', '-')
